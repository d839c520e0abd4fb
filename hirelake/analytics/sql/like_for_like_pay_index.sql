WITH raw_jobs AS (
    SELECT {'month': date_trunc('month', run_ts)::DATE, 'key': job_hash} AS id, job_hash,
           last(job_title ORDER BY run_ts) AS job_title, '' AS company,
           last(salary ORDER BY run_ts) AS salary, '' AS skills, max(run_ts) AS scraped_at
    FROM {{sightings}} GROUP BY 1, 2
),
priced AS (
    SELECT job_id.month AS month_start, job_role, job_level, min_usd
    FROM {{int_jobs_categorized}} JOIN {{normalize_salary_usd}} USING (job_id) WHERE min_usd > 0
),
classes AS (
    SELECT month_start, job_role, job_level, count(*) AS jobs, median(min_usd) AS pay
    FROM priced GROUP BY ALL
),
indexed AS (
    SELECT now.month_start, count(base.jobs) AS matched_groups,
           100 * sum(base.jobs * now.pay) / sum(base.jobs * base.pay) AS pay_index
    FROM classes AS now
    LEFT JOIN (FROM classes WHERE month_start = (SELECT min(month_start) FROM classes)) AS base
        USING (job_role, job_level)
    GROUP BY ALL
)
SELECT month_start, count(*) AS job_count, median(min_usd) AS median_usd, matched_groups, pay_index
FROM priced JOIN indexed USING (month_start) GROUP BY ALL
