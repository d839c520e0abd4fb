WITH priced AS (
    SELECT job_id, min_usd / exp(avg(ln(min_usd)) OVER (PARTITION BY job_role, job_level)) AS ratio
    FROM {{normalize_salary_usd}} JOIN {{int_jobs_categorized}} USING (job_id)
    WHERE min_usd BETWEEN 100 AND 10000
)
SELECT skill_name, count(*) AS job_count, round(exp(avg(ln(ratio))), 4) AS pay_ratio
FROM priced JOIN {{job_skill_links}} USING (job_id)
GROUP BY skill_name HAVING count(*) >= 5
