SELECT 'fct_skills' AS mart, row_number() OVER (ORDER BY job_count DESC, skill_name) AS record_no, *
FROM {{fct_skills}}
UNION ALL BY NAME
SELECT 'fct_salary_by_role_level' AS mart,
       row_number() OVER (ORDER BY job_role, job_level) AS record_no, *
FROM {{fct_salary_by_role_level}}
