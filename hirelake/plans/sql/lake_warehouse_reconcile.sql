WITH stored AS (
    FROM raw_jobs WHERE job_hash IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY job_hash)
)
SELECT job_hash,
       CASE WHEN id IS NULL THEN 'lake_only'
            WHEN object_key IS NULL THEN 'warehouse_only'
            WHEN [coalesce(nullif(v, 'N/A'), '') FOR v IN [lake.salary, lake.skills]]
               = [coalesce(nullif(v, 'N/A'), '') FOR v IN [stored.salary, stored.skills]]
                THEN 'same'
            ELSE 'different' END AS status,
       id AS job_id, object_key
FROM {{dedup_keep_last}} AS lake FULL JOIN stored USING (job_hash)
