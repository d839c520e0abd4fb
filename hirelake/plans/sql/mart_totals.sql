-- What one attempt to publish the marts of raw_jobs comes to.
SELECT (SELECT count(*) FROM raw_jobs) AS input_rows,
       count(*)::INTEGER AS failed_checks, count(*) = 0 AS published,
       (SELECT count(*) FROM {{job_skill_links}}) AS live_skill_total,
       (SELECT count(min_salary_estimate) FROM {{stg_jobs}}) AS live_salary_total
FROM {{quality_checks}} WHERE NOT passed
