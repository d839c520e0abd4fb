WITH read AS (
    SELECT id AS job_id, lower(salary) AS offer,
           CASE WHEN regexp_matches(offer, 'triệu|vnd') THEN 'VND'
                WHEN regexp_matches(offer, 'usd|\$') THEN 'USD' END AS currency,
           regexp_matches(offer, '^ *(up to|-)') AS is_ceiling,
           regexp_extract_all(offer, '[0-9]+(?:[.,][0-9]+)*k?')[1:2] AS numbers
    FROM raw_jobs
),
converted AS (
    SELECT *, [regexp_replace(number, '[^0-9]', '', 'g')::DOUBLE
                   / 10 ** length(regexp_extract(number, '[.,]([0-9]{1,2}|[0-9]{4,})k?$', 1))
                   * if(suffix(number, 'k'), 1000, 1) * if(contains(offer, 'triệu'), 1000000, 1)
                   / CASE currency WHEN 'VND' THEN 25000 WHEN 'USD' THEN 1 END
               FOR number IN numbers] AS dollars
    FROM read
)
SELECT job_id, currency,
       if(len(dollars) = 2 OR NOT is_ceiling, list_min(dollars), NULL) AS min_usd,
       if(len(dollars) = 2 OR is_ceiling, list_max(dollars), NULL) AS max_usd
FROM converted
