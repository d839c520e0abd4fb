WITH flagged AS (
    SELECT job_hash, run_ts,
           run_ts > lag(run_ts) OVER (PARTITION BY job_hash ORDER BY run_ts) + INTERVAL 168 HOURS
               AS is_return
    FROM {{sightings}}
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (is_return) OVER (PARTITION BY job_hash ORDER BY run_ts)
                  AS spell_no
    FROM flagged
)
SELECT job_hash, spell_no, min(run_ts) AS started_at, max(run_ts) AS ended_at, count(*) AS runs_seen
FROM numbered GROUP BY ALL
