WITH aged AS (
    SELECT *, (SELECT max(run_ts)::DATE FROM scraped_jobs) - run_ts::DATE AS days_ago
    FROM {{sighted_skills}}
),
gains AS (
    SELECT skill_name, count(DISTINCT job_hash) FILTER (days_ago < 28) AS recent_jobs,
           count(DISTINCT job_hash) FILTER (days_ago BETWEEN 28 AND 55) AS earlier_jobs,
           recent_jobs - earlier_jobs AS gain
    FROM aged GROUP BY skill_name
)
SELECT (row_number() OVER (ORDER BY gain DESC, skill_name))::INTEGER AS skill_rank, *
FROM gains WHERE gain > 0 QUALIFY skill_rank <= 20
