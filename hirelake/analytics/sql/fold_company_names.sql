WITH names AS (
    SELECT company_name, count(*) AS jobs,
           array_to_string(regexp_extract_all(lower(company_name), '[^ \t\r\n\x{A0}]+'), ' ')
               .regexp_replace('^công ty (tnhh |cổ phần )?', '')
               .regexp_replace(',? (co\.?,? ltd|ltd|jsc|llc|inc|corp)\.?$', '') AS company_key
    FROM {{stg_jobs}} GROUP BY company_name
)
SELECT company_key, first(company_name ORDER BY jobs DESC, company_name) AS display_name,
       count(*) AS spelling_count, sum(jobs)::BIGINT AS job_count
FROM names WHERE company_key NOT IN ('', 'n/a') GROUP BY company_key
