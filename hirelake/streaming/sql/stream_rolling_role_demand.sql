WITH raw_jobs AS (SELECT *, run_ts::DATE AS id, run_ts AS scraped_at FROM {{keyed_cards}})
SELECT period_start, job_role, count(DISTINCT job_hash) AS job_count
FROM (SELECT *, job_id - unnest(range(7))::INTEGER AS period_start FROM {{int_jobs_categorized}})
GROUP BY ALL
