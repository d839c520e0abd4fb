-- raw_jobs after merging the table `arrived` so that each posting's newest card wins.
WITH newest AS (
    SELECT job_hash, first(job_title ORDER BY run_ts, object_key, row_no) AS job_title,
           first(company ORDER BY run_ts, object_key, row_no) AS company,
           last(salary ORDER BY run_ts, object_key, row_no DESC) AS salary,
           last(skills ORDER BY run_ts, object_key, row_no DESC) AS skills, max(run_ts) AS run_ts
    FROM arrived WHERE NOT overlong GROUP BY job_hash
)
SELECT stored.id AS old_id, job_hash,
       if(stored.id IS NULL, newest.job_title, stored.job_title) AS job_title,
       if(stored.id IS NULL, newest.company, stored.company) AS company,
       if(run_ts IS NULL OR scraped_at > run_ts, stored.salary, newest.salary) AS salary,
       if(run_ts IS NULL OR scraped_at > run_ts, stored.skills, newest.skills) AS skills,
       greatest(run_ts, scraped_at) AS scraped_at
FROM raw_jobs AS stored FULL JOIN newest USING (job_hash)
