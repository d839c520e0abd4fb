WITH unkeyed AS (FROM {{file_rows}} WHERE regexp_full_match(object_key, 'data/raw/[^/]*\.csv')),
loaded AS {{keyed_rows}}
FROM {{first_rows_merged}}
