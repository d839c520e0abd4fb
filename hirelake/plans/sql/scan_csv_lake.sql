SELECT * EXCLUDE (file_time) FROM {{file_rows}} WHERE object_key LIKE 'raw/%.csv'
