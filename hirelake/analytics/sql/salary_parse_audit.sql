SELECT outcome, is_usd, sum(job_count)::BIGINT AS job_count, count(raw_salary) AS text_count
FROM {{parse_salary}} GROUP BY ALL
