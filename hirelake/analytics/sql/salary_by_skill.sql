SELECT skill_name, count(*) AS job_count,
       median(min_salary_estimate::DOUBLE) AS median_min_salary,
       median(max_salary_estimate::DOUBLE) AS median_max_salary
FROM {{stg_jobs}} JOIN {{job_skill_links}} USING (job_id)
WHERE is_usd AND min_salary_estimate IS NOT NULL
GROUP BY ALL
