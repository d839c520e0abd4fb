-- The rows of the table `unkeyed` with their keys filled, flagged if too long for the warehouse.
SELECT * EXCLUDE (job_hash),
       coalesce(job_hash, md5(coalesce(job_title, 'N/A') || '_' || coalesce(company, 'N/A')))
           AS job_hash,
       unkeyed.job_hash IS NULL AS was_missing,
       coalesce(length(job_title) > 255 OR length(company) > 255 OR length(salary) > 100, false)
           AS overlong
FROM unkeyed
