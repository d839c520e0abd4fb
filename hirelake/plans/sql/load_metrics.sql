WITH firsts AS (
    SELECT job_hash, min(run_ts) AS run_ts, true AS is_insert
    FROM {{accepted_sightings}} ANTI JOIN raw_jobs USING (job_hash) GROUP BY job_hash
)
SELECT run_ts, delivered_rows, sum(copies)::BIGINT AS card_count, count(*) AS batch_rows,
       bool_or(overlong) AS rejected, count(is_insert) AS inserted,
       if(bool_or(overlong), 0, count(*) - count(is_insert)) AS updated
FROM {{sightings}}
JOIN (SELECT run_ts, count(*) AS delivered_rows FROM scraped_jobs GROUP BY ALL) USING (run_ts)
LEFT JOIN firsts USING (run_ts, job_hash)
GROUP BY run_ts, delivered_rows
