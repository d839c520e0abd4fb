SELECT run_ts, job_hash, row_no, job_title, company, salary, skills, copies FROM {{sightings}}
