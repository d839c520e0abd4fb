-- raw_jobs after merging each posting's first fitting row in the table `loaded`.
WITH batch AS (
    SELECT *, TIMESTAMP '2025-04-01' AS run_ts FROM loaded WHERE NOT overlong
    QUALIFY row_number() OVER (PARTITION BY job_hash ORDER BY object_key, row_no) = 1
)
FROM {{batch_merged}}
