WITH named AS (
    SELECT job_id, scraped_at::DATE AS scraped_date,
           array_to_string(regexp_extract_all(lower(company_name), '[^ \t\r\n\x{A0}]+'), ' ')
               .regexp_replace('^công ty (tnhh |cổ phần )?', '')
               .regexp_replace(',? (co\.?,? ltd|ltd|jsc|llc|inc|corp)\.?$', '') AS company_key
    FROM {{stg_jobs}}
),
listed AS (
    SELECT job_id, list_sort(list(DISTINCT display_name)) AS names
    FROM {{job_skill_links}} JOIN {{fold_skill_spellings}}
        ON skill_key = regexp_replace(lower(skill_name), '[ \t\x{A0}.-]', '', 'g')
    GROUP BY job_id
)
SELECT job_id, display_name AS employer_name, job_role, job_level, min_usd, max_usd, scraped_date,
       coalesce(len(names), 0) AS skill_count,
       coalesce(array_to_string(names, ', '), '') AS skill_names
FROM named
JOIN {{int_jobs_categorized}} USING (job_id)
JOIN {{normalize_salary_usd}} USING (job_id)
LEFT JOIN {{fold_company_names}} USING (company_key)
LEFT JOIN listed USING (job_id)
