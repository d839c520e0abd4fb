SELECT old_id, merged.job_hash, if(old_id IS NULL, 'insert', 'update') AS change_type,
       stored.salary AS old_salary, merged.salary AS new_salary,
       stored.skills AS old_skills, merged.skills AS new_skills, merged.scraped_at
FROM {{runs_merged}} AS merged LEFT JOIN raw_jobs AS stored ON stored.id = old_id
WHERE old_id IS NULL
   OR stored.salary IS DISTINCT FROM merged.salary
   OR stored.skills IS DISTINCT FROM merged.skills
