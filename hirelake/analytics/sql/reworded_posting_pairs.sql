WITH titles AS (
    SELECT job_id, lower(company_name) AS employer, words FROM {{title_words}}
    WHERE lower(company_name) NOT IN ('', 'n/a') AND len(words) > 0
)
SELECT a.job_id AS job_id_a, b.job_id AS job_id_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM titles AS a JOIN titles AS b ON a.employer = b.employer AND a.job_id < b.job_id
WHERE similarity >= 4 / 5
