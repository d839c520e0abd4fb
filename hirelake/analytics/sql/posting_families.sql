WITH RECURSIVE pairs AS {{reworded_posting_pairs}},
steps AS (SELECT job_id_a, job_id_b FROM pairs UNION ALL SELECT job_id_b, job_id_a FROM pairs),
reached AS (
    SELECT id AS job_id, id AS origin FROM raw_jobs
    UNION
    SELECT job_id_b, origin FROM reached JOIN steps ON job_id = job_id_a WHERE origin < job_id_b
)
SELECT job_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY job_id
