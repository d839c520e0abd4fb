WITH texts AS (
    SELECT raw_salary, is_usd, min_salary_estimate, max_salary_estimate, count(*) AS job_count
    FROM {{stg_jobs}} GROUP BY ALL
),
spans AS (
    -- Of each of the first two pieces that has digits, the text from its first digit to its last.
    SELECT *, [regexp_extract(piece, '(?s)[0-9](.*[0-9])?')
               FOR piece IN string_split(coalesce(raw_salary, ''), '-')[1:2]
               IF regexp_matches(piece, '[0-9]')] AS numbers
    FROM texts
)
SELECT raw_salary, is_usd, min_salary_estimate, max_salary_estimate,
       CASE WHEN len(numbers) = 0 THEN 'no_number'
            WHEN len(numbers) > list_count([min_salary_estimate, max_salary_estimate])
                THEN 'overflow'
            WHEN regexp_matches(array_to_string(numbers, ''), '[^0-9.,]') THEN 'fused'
            WHEN min_salary_estimate IS NULL THEN 'max_only'
            WHEN max_salary_estimate IS NULL THEN 'min_only'
            WHEN min_salary_estimate > max_salary_estimate THEN 'inverted'
            ELSE 'range' END AS outcome,
       job_count
FROM spans
