WITH unknown AS (
    SELECT *, job_hash AS id, run_ts AS scraped_at
    FROM {{sightings}} ANTI JOIN raw_jobs USING (job_hash)
    QUALIFY row_number() OVER (PARTITION BY job_hash ORDER BY run_ts) = 1
)
SELECT job_hash, run_ts AS first_seen, job_title, company, salary, job_role, job_level
FROM unknown JOIN (WITH raw_jobs AS (FROM unknown) FROM {{int_jobs_categorized}}) USING (job_hash)
