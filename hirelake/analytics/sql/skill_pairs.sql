WITH links AS (SELECT *, count(*) OVER (PARTITION BY skill_name) AS jobs FROM {{job_skill_links}})
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS job_count,
       count(*) * (SELECT count(DISTINCT job_id) FROM links) / (a.jobs * b.jobs) AS lift
FROM links AS a JOIN links AS b ON a.job_id = b.job_id AND a.skill_name < b.skill_name
GROUP BY a.skill_name, b.skill_name, a.jobs, b.jobs
HAVING count(*) >= 5
