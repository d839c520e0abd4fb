WITH batch AS (
    SELECT job_hash, first(job_title ORDER BY run_ts) AS job_title,
           first(company ORDER BY run_ts) AS company, last(salary ORDER BY run_ts) AS salary,
           last(skills ORDER BY run_ts) AS skills, max(run_ts) AS run_ts
    FROM {{accepted_sightings}} GROUP BY job_hash
)
FROM {{batch_merged}}
