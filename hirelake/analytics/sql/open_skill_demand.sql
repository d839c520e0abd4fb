WITH raw_jobs AS {{current_postings}}
SELECT skill_name, count(*) AS job_count, count(*) FILTER (is_open) AS open_jobs,
       open_jobs / job_count AS open_share
FROM {{job_skill_links}} JOIN {{posting_lifecycle}} ON job_id = job_hash
GROUP BY skill_name
