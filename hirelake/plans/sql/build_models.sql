SELECT 'stg_jobs' AS model, 'view' AS materialized, count(*) AS row_count, count(*) AS job_total
FROM {{stg_jobs}}
UNION ALL
SELECT 'int_jobs_categorized', 'view', count(*), count(*) FROM {{int_jobs_categorized}}
UNION ALL
SELECT 'fct_skills', 'table', count(*), coalesce(sum(job_count), 0)::BIGINT FROM {{fct_skills}}
UNION ALL
SELECT 'fct_salary_by_role_level', 'table', count(*), coalesce(sum(total_jobs), 0)::BIGINT
FROM {{fct_salary_by_role_level}}
