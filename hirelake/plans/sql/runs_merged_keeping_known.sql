WITH batch AS (
    SELECT job_hash,
           first(salary ORDER BY run_ts) AS salary, first(skills ORDER BY run_ts) AS skills,
           last(salary ORDER BY run_ts) FILTER (salary <> 'N/A') AS known_salary,
           last(skills ORDER BY run_ts) FILTER (skills <> 'N/A') AS known_skills
    FROM {{accepted_sightings}} GROUP BY job_hash
)
SELECT old_id, merged.job_hash, merged.job_title, merged.company,
       coalesce(known_salary, if(old_id IS NULL, batch.salary, stored.salary)) AS salary,
       coalesce(known_skills, if(old_id IS NULL, batch.skills, stored.skills)) AS skills,
       merged.scraped_at
FROM {{runs_merged}} AS merged
LEFT JOIN batch USING (job_hash)
LEFT JOIN raw_jobs AS stored ON stored.id = old_id
