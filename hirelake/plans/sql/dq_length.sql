SELECT DISTINCT *
FROM (
    SELECT run_ts, row_no, unnest(['job_title', 'company', 'salary']) AS column_name,
           length(unnest([job_title, company, salary]))::INTEGER AS char_count,
           unnest([255, 255, 100]) AS char_limit
    FROM scraped_jobs
)
WHERE char_count > char_limit
