-- Every stored file with its status, and its records as lists of unquoted fields.
WITH decoded AS (
    SELECT object_key, modified_at, regexp_replace(try(decode(body)), '^\x{FEFF}', '') AS content
    FROM lake_files
),
split AS (
    SELECT *, '(?:"(?:[^"]|"")*"(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*|)' AS field,
           [regexp_extract_all(line || ',', '(' || field || '),', 1)
            FOR line IN regexp_extract_all(content, field || '(?:,' || field || ')*')
            IF line <> ''] AS lines
    FROM decoded
)
SELECT object_key,
       CASE WHEN content IS NULL THEN 'bad_encoding'
            WHEN regexp_full_match(content, '[\r\n]*') THEN 'empty'
            WHEN NOT regexp_full_match(content, field || '(?:[,\r\n]' || field || ')*')
                THEN 'open_quote'
            WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'surplus_fields'
            ELSE 'ok' END AS status,
       if(status = 'ok', len(lines) - 1, NULL) AS row_count,
       try_strptime(regexp_extract(object_key, 'jobs_(\d{8}_\d{6})\.csv$', 1), '%Y%m%d_%H%M%S')
           AS run_ts,
       coalesce(run_ts, modified_at) AS file_time,
       [[if(cell[1] = '"',
            replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"', ''),
            cell) FOR cell IN line] FOR line IN lines] AS records
FROM split
