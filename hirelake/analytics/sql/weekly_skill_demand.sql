WITH counts AS (
    SELECT date_trunc('week', run_ts)::DATE AS week_start, skill_name,
           count(DISTINCT job_hash) AS job_count
    FROM {{sighted_skills}} GROUP BY ALL
),
market AS (
    SELECT date_trunc('week', run_ts)::DATE AS week_start, count(DISTINCT job_hash) AS postings
    FROM {{sightings}} GROUP BY ALL
)
SELECT counts.*, counts.job_count / postings AS job_share,
       coalesce(earlier.job_count, 0) AS previous_count
FROM counts JOIN market USING (week_start)
LEFT JOIN counts AS earlier
  ON earlier.skill_name = counts.skill_name AND earlier.week_start = counts.week_start - 7
