WITH unkeyed AS (FROM {{file_rows}} WHERE object_key LIKE 'raw/%.csv') FROM {{keyed_rows}}
