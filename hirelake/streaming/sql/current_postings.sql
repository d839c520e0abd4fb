-- Every posting on the cards, named by its oldest card and with the offer of its newest.
SELECT job_hash AS id, job_hash, first(job_title ORDER BY run_ts) AS job_title,
       first(company ORDER BY run_ts) AS company, last(salary ORDER BY run_ts) AS salary,
       last(skills ORDER BY run_ts) AS skills, max(run_ts) AS scraped_at
FROM {{sightings}} GROUP BY job_hash
