SELECT (row_number() OVER (ORDER BY other_jobs DESC, word))::INTEGER AS word_rank, *
FROM (
    SELECT word, count(*) FILTER (job_role = 'Software Engineer / Other') AS other_jobs,
           count(*) AS all_jobs
    FROM (SELECT job_role, unnest(words) AS word FROM {{title_words}}) GROUP BY word
)
WHERE other_jobs > 0 QUALIFY word_rank <= 100
