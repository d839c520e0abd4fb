-- raw_jobs after merging the table `batch`, without the ids, which are free for new rows.
SELECT stored.id AS old_id, job_hash,
       if(stored.id IS NULL, batch.job_title, stored.job_title) AS job_title,
       if(stored.id IS NULL, batch.company, stored.company) AS company,
       if(batch.run_ts IS NULL, stored.salary, batch.salary) AS salary,
       if(batch.run_ts IS NULL, stored.skills, batch.skills) AS skills,
       coalesce(batch.run_ts, stored.scraped_at) AS scraped_at
FROM raw_jobs AS stored FULL JOIN batch USING (job_hash)
