SELECT *, count(*) OVER (PARTITION BY run_ts, job_hash) AS copies
FROM {{keyed_cards}}
QUALIFY row_number() OVER (PARTITION BY run_ts, job_hash ORDER BY row_no) = 1
