WITH flagged AS (
    SELECT *, lag(run_ts) OVER posting IS NULL
              OR salary IS DISTINCT FROM lag(salary) OVER posting
              OR skills IS DISTINCT FROM lag(skills) OVER posting AS is_start
    FROM {{sightings}} WINDOW posting AS (PARTITION BY job_hash ORDER BY run_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY job_hash ORDER BY run_ts) AS version_no
    FROM flagged
)
SELECT job_hash, version_no, salary, skills, min(run_ts) AS valid_from,
       lead(min(run_ts)) OVER (PARTITION BY job_hash ORDER BY version_no) AS valid_to,
       count(*) AS runs_seen
FROM numbered GROUP BY job_hash, version_no, salary, skills
