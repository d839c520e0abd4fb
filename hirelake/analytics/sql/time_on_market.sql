WITH raw_jobs AS (
    SELECT *, job_hash AS id, '' AS salary, '' AS skills, last_seen AS scraped_at
    FROM {{posting_lifecycle}}
    WHERE first_seen > (SELECT min(run_ts) FROM scraped_jobs) + INTERVAL 168 HOURS
),
aged AS (
    SELECT job_role, is_open, (last_seen::DATE - first_seen::DATE)::INTEGER AS days_listed,
           count(*) OVER (PARTITION BY job_role ORDER BY days_listed DESC) AS observed_jobs
    FROM raw_jobs JOIN {{int_jobs_categorized}} USING (job_hash)
)
SELECT *, product(1 - closed_jobs / observed_jobs)
              OVER (PARTITION BY job_role ORDER BY days_listed) AS listed_share
FROM (
    SELECT job_role, days_listed, observed_jobs, count(*) FILTER (NOT is_open) AS closed_jobs
    FROM aged GROUP BY ALL
)
