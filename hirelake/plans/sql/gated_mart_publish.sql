WITH valid AS (SELECT * FROM raw_jobs WHERE id NOT IN (SELECT job_id FROM {{dq_failing_rows}})),
one AS (WITH raw_jobs AS (FROM valid) FROM {{mart_totals}}),
two AS {{mart_totals}}
SELECT 1 AS attempt, * FROM one
UNION ALL
SELECT 2, input_rows, failed_checks, published,
       if(published, live_skill_total, (SELECT live_skill_total FROM one)),
       if(published, live_salary_total, (SELECT live_salary_total FROM one))
FROM two
