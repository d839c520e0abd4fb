WITH in_dollars AS (FROM raw_jobs WHERE contains(salary, 'USD'))
SELECT * FROM (WITH raw_jobs AS (FROM in_dollars) FROM {{fct_salary_by_role_level}})
