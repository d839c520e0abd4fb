SELECT *, md5(job_title || '_' || company) AS expected_hash,
       job_hash <> expected_hash AS mismatched,
       count(*) OVER (PARTITION BY job_hash) > 1 AS collides
FROM (
    SELECT DISTINCT job_hash, coalesce(job_title, 'N/A') AS job_title,
           coalesce(company, 'N/A') AS company
    FROM scraped_jobs WHERE job_hash IS NOT NULL
)
QUALIFY mismatched OR collides
