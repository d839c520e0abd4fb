SELECT *, coalesce(array_to_string(
           [name FOR name IN ['job_hash', 'job_title', 'company', 'salary', 'skills']
            IF NOT list_contains(string_split(header, ','), name)], ','), '') AS missing_columns
FROM (
    SELECT array_to_string(records[1], ',') AS header, count(*) AS file_count,
           sum(row_count)::BIGINT AS row_count,
           min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
    FROM {{parsed_files}} WHERE status = 'ok' AND object_key LIKE 'raw/%.csv'
    GROUP BY ALL
)
