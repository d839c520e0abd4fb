WITH raw_jobs AS (SELECT {run_ts: run_ts, job_hash: job_hash} AS id, skills FROM {{sightings}})
SELECT job_id.run_ts, job_id.job_hash, skill_name FROM {{job_skill_links}}
