SELECT id AS job_id, 'job_hash_unique' AS check_name, job_hash, copies
FROM raw_jobs JOIN {{dq_unique_job_hash}} USING (job_hash)
UNION ALL
SELECT id, 'job_hash_not_null', job_hash, NULL FROM raw_jobs WHERE job_hash IS NULL
UNION ALL
SELECT id, 'title_not_null', job_hash, NULL FROM raw_jobs WHERE job_title IS NULL
