SELECT run_ts, row_no, job_hash, was_missing FROM {{keyed_cards}}
