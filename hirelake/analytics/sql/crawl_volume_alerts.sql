WITH crawled AS (
    SELECT run_ts::DATE AS crawl_date, count(DISTINCT job_hash) AS postings
    FROM {{keyed_cards}} GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(crawl_date), max(crawl_date), INTERVAL 1 DAY))::DATE
               AS run_date
    FROM crawled
)
SELECT *, CASE WHEN posting_count = 0 THEN 'missed'
               WHEN 2 * posting_count < typical_count THEN 'low' ELSE 'ok' END AS status
FROM (
    SELECT run_date, coalesce(postings, 0) AS posting_count,
           (SELECT median(postings) FROM crawled WHERE run_date - crawl_date BETWEEN 1 AND 7)
               AS typical_count
    FROM calendar LEFT JOIN crawled ON crawl_date = run_date
)
