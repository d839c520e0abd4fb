WITH months AS (SELECT DISTINCT date_trunc('month', run_ts)::DATE AS month_start FROM scraped_jobs),
raw_jobs AS (
    SELECT month_start AS id, job_hash, first(job_title ORDER BY run_ts) AS job_title,
           '' AS company, last(salary ORDER BY run_ts) AS salary, '' AS skills,
           max(run_ts) AS scraped_at
    FROM {{sightings}} JOIN months ON run_ts < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, job_hash
)
SELECT job_id AS month_start, job_role, job_level, count(*) AS total_jobs,
       floor(avg(min_salary_estimate) + 0.5) AS avg_min_salary_usd,
       floor(avg(max_salary_estimate) + 0.5) AS avg_max_salary_usd,
       max(max_salary_estimate) AS highest_salary_offered_usd
FROM {{int_jobs_categorized}} WHERE min_salary_estimate IS NOT NULL
GROUP BY ALL
