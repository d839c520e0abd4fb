SELECT object_key, status, row_count, run_ts FROM {{parsed_files}} WHERE object_key LIKE 'raw/%.csv'
