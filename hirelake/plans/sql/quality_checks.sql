SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_jobs' AS model, 'job_hash' AS column_name, 'unique' AS check_name,
           count(*) AS failures
    FROM {{dq_unique_job_hash}}
    UNION ALL
    SELECT 'stg_jobs', 'job_hash', 'not_null', count(*) - count(job_hash) FROM raw_jobs
    UNION ALL
    SELECT 'stg_jobs', 'title', 'not_null', count(*) - count(job_title) FROM raw_jobs
    UNION ALL
    SELECT 'fct_skills', 'skill_name', 'not_null', count(*) - count(skill_name) FROM {{fct_skills}}
)
