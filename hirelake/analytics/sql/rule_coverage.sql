SELECT rule_id, taxonomy, label, count(job_id) AS matched_jobs,
       count(*) FILTER (wins) AS decided_jobs,
       CASE WHEN matched_jobs = 0 THEN 'unused' WHEN decided_jobs = 0 THEN 'shadowed'
            ELSE 'active' END AS status
FROM title_rules LEFT JOIN {{rule_matches}} USING (rule_id, taxonomy, label)
GROUP BY rule_id, taxonomy, label
