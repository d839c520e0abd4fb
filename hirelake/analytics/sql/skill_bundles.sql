WITH RECURSIVE listed AS {{job_skill_links}},
needed AS (SELECT greatest(5, count(DISTINCT job_id) / 200) AS jobs FROM listed),
links AS (FROM listed QUALIFY count(*) OVER (PARTITION BY skill_name) >= (FROM needed)),
subsets AS (
    SELECT job_id, [skill_name] AS names FROM links
    UNION ALL
    SELECT job_id, list_append(names, skill_name)
    FROM subsets JOIN links USING (job_id) WHERE len(names) < 4 AND skill_name > names[-1]
)
SELECT array_to_string(names, ', ') AS bundle, len(names)::INTEGER AS bundle_size,
       count(*) AS job_count
FROM subsets WHERE len(names) > 1
GROUP BY names HAVING count(*) >= (FROM needed)
