-- Every rule that matches every posting, and whether it wins within its taxonomy.
SELECT job_id, taxonomy, label, rule_id,
       row_number() OVER (PARTITION BY job_id, taxonomy ORDER BY priority, rule_id) = 1 AS wins
FROM (SELECT job_id, lower(coalesce(title, '')) AS folded FROM {{stg_jobs}})
JOIN title_rules
  ON if(at_start, starts_with(folded, lower(pattern)), contains(folded, lower(pattern)))
