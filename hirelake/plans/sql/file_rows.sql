-- The records of all readable stored files, in the lake or not.
WITH records AS (
    SELECT object_key, file_time, records[1] AS names, unnest(records) AS cells,
           generate_subscripts(records, 1) - 1 AS row_no
    FROM {{parsed_files}} WHERE status = 'ok'
),
nulled AS (
    -- The usual spellings of "no value" in CSV exports.
    SELECT * REPLACE ([
        if(cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
           NULL, cell)
        FOR cell IN cells] AS cells)
    FROM records WHERE row_no > 0
)
SELECT object_key, row_no, file_time,
       cells[list_position(names, 'job_hash')] AS job_hash,
       cells[list_position(names, 'job_title')] AS job_title,
       cells[list_position(names, 'company')] AS company,
       cells[list_position(names, 'salary')] AS salary,
       cells[list_position(names, 'skills')] AS skills
FROM nulled
