SELECT job_hash, first(job_title ORDER BY run_ts) AS job_title,
       first(company ORDER BY run_ts) AS company, min(run_ts) AS first_seen,
       max(run_ts) AS last_seen, count(*) AS runs_seen, count(DISTINCT run_ts::DATE) AS days_seen,
       max(run_ts) + INTERVAL 168 HOURS >= (SELECT max(run_ts) FROM scraped_jobs) AS is_open
FROM {{sightings}} GROUP BY job_hash
