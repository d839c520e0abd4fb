WITH roles AS (
    SELECT job_id, job_role, count(*) OVER (PARTITION BY job_role) AS role_jobs
    FROM {{int_jobs_categorized}}
)
SELECT job_role,
       (row_number() OVER (PARTITION BY job_role ORDER BY count(*) DESC, skill_name))::INTEGER
           AS skill_rank,
       skill_name, count(*) AS job_count, count(*) / role_jobs AS role_share
FROM roles JOIN {{job_skill_links}} USING (job_id)
GROUP BY job_role, role_jobs, skill_name
QUALIFY skill_rank <= 10
