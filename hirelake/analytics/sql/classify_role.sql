SELECT title, job_role, count(*) AS job_count FROM {{int_jobs_categorized}} GROUP BY ALL
