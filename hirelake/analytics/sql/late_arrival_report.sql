WITH seen AS {{sightings}},
runs AS (SELECT run_ts, max(landed_at) AS completed_at FROM scraped_jobs GROUP BY ALL),
flagged AS (
    SELECT run_ts, EXISTS (
        FROM seen AS newer WHERE newer.job_hash = seen.job_hash
         AND newer.run_ts > seen.run_ts AND newer.landed_at < seen.landed_at) AS is_stale
    FROM seen
)
SELECT run_ts, completed_at, (epoch_us(completed_at) - epoch_us(run_ts)) / 1e6 AS delay_seconds,
       count(*) AS sighting_count, count(*) FILTER (is_stale) AS stale_count
FROM flagged JOIN runs USING (run_ts) GROUP BY run_ts, completed_at
