WITH weeks AS (
    SELECT job_hash, date_trunc('week', run_ts)::DATE AS seen_week,
           date_trunc('week', min(run_ts) OVER (PARTITION BY job_hash))::DATE AS cohort_week
    FROM {{sightings}}
),
cohorts AS (SELECT cohort_week, count(DISTINCT job_hash) AS cohort_jobs FROM weeks GROUP BY ALL)
SELECT cohort_week, ((seen_week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT job_hash) AS listed_jobs, cohort_jobs,
       listed_jobs / cohort_jobs AS listed_share
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, seen_week, cohort_jobs
