SELECT title, job_level, count(*) AS job_count FROM {{int_jobs_categorized}} GROUP BY ALL
