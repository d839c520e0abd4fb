WITH raw_jobs AS {{current_postings}} SELECT * FROM {{fct_salary_by_role_level}}
