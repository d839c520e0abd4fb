SELECT reviewed_role, job_role, count(*) AS job_count,
       count(*) / sum(count(*)) OVER (PARTITION BY reviewed_role) AS label_share,
       reviewed_role = job_role AS agrees
FROM role_labels JOIN {{int_jobs_categorized}} USING (job_id)
GROUP BY reviewed_role, job_role
