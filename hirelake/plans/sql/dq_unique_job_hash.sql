SELECT job_hash, count(*) AS copies
FROM raw_jobs WHERE job_hash IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
