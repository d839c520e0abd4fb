SELECT regexp_replace(lower(skill_name), '[ \t\x{A0}.-]', '', 'g') AS skill_key,
       first(skill_name ORDER BY mart.job_count DESC, skill_name) AS display_name,
       count(DISTINCT skill_name) AS spelling_count, count(DISTINCT job_id) AS job_count
FROM {{job_skill_links}} JOIN {{fct_skills}} AS mart USING (skill_name)
WHERE skill_key <> ''
GROUP BY skill_key
