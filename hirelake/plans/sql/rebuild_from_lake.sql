WITH raw_jobs AS (
    SELECT job_hash AS id, first(skills ORDER BY object_key, row_no) AS skills
    FROM {{keyed_lake_rows}} WHERE NOT overlong GROUP BY job_hash
)
SELECT * FROM {{fct_skills}}
