SELECT job_id, taxonomy, label, rule_id
FROM (
    SELECT id AS job_id, unnest((SELECT list(DISTINCT taxonomy) FROM title_rules)) AS taxonomy
    FROM raw_jobs
)
LEFT JOIN (FROM {{rule_matches}} WHERE wins) USING (job_id, taxonomy)
