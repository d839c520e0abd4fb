WITH unkeyed AS (FROM raw_jobs)
SELECT min(id) AS id, job_hash,
       first(job_title ORDER BY id) AS job_title, first(company ORDER BY id) AS company,
       last(salary ORDER BY scraped_at NULLS FIRST, id) AS salary,
       last(skills ORDER BY scraped_at NULLS FIRST, id) AS skills,
       max(scraped_at) AS scraped_at, count(*) AS merged_rows
FROM {{keyed_rows}} GROUP BY job_hash
