WITH raw_jobs AS (SELECT *, row_no AS id, run_ts AS scraped_at FROM {{sightings}})
SELECT job_hash, scraped_at AS changed_at,
       lag(min_salary_estimate) OVER posting AS old_min,
       lag(max_salary_estimate) OVER posting AS old_max,
       min_salary_estimate AS new_min, max_salary_estimate AS new_max
FROM {{stg_jobs}} WHERE min_salary_estimate IS NOT NULL
WINDOW posting AS (PARTITION BY job_hash ORDER BY scraped_at)
QUALIFY old_min IS NOT NULL AND (old_min <> new_min OR old_max IS DISTINCT FROM new_max)
