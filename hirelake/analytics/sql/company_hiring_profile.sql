WITH postings AS (
    SELECT categories.*, scraped_at,
           count(*) OVER (PARTITION BY company_name, job_role) AS role_jobs
    FROM {{int_jobs_categorized}} AS categories JOIN raw_jobs ON id = job_id
    WHERE company_name NOT IN ('', 'N/A')
),
breadth AS (
    SELECT company_name, count(DISTINCT skill_name) AS skill_count
    FROM postings LEFT JOIN {{job_skill_links}} USING (job_id) GROUP BY ALL
)
SELECT company_name, count(*) AS job_count, count(min_salary_estimate) AS disclosed_jobs,
       count(DISTINCT job_role) AS role_count,
       first(job_role ORDER BY role_jobs DESC, job_role) AS top_role,
       skill_count, max(scraped_at) AS last_scraped_at
FROM postings JOIN breadth USING (company_name)
GROUP BY ALL
