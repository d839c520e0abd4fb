SELECT file_time::DATE AS run_date, count(DISTINCT object_key) AS file_count,
       count(*) AS row_count, count(DISTINCT job_hash) AS posting_count
FROM {{keyed_lake_rows}} GROUP BY ALL
