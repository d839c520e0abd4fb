SELECT job_hash, job_title, company, salary, skills, object_key, row_no,
       salary IS DISTINCT FROM first_value(salary) OVER posting
           OR skills IS DISTINCT FROM first_value(skills) OVER posting AS differs_from_first
FROM {{keyed_lake_rows}}
WINDOW posting AS (PARTITION BY job_hash ORDER BY object_key, row_no)
QUALIFY lead(row_no) OVER posting IS NULL
