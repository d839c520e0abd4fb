WITH merged AS (SELECT row_number() OVER () AS id, skills FROM {{runs_merged}}),
fresh AS (WITH raw_jobs AS (FROM merged) FROM {{fct_skills}})
SELECT skill_name, coalesce(stored.job_count, 0) AS old_count,
       coalesce(fresh.job_count, 0) AS job_count
FROM {{fct_skills}} AS stored FULL JOIN fresh USING (skill_name)
