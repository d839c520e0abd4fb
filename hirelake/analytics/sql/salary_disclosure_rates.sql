SELECT coalesce(job_role, '(total)') AS job_role, coalesce(job_level, '(total)') AS job_level,
       job_count, disclosed_jobs, disclosed_jobs / job_count AS disclosed_share
FROM (
    SELECT job_role, job_level, count(*) AS job_count, count(min_salary_estimate) AS disclosed_jobs
    FROM {{int_jobs_categorized}} GROUP BY CUBE (job_role, job_level)
)
WHERE job_count > 0
