WITH calendar AS (
    SELECT unnest(generate_series(min(run_ts)::DATE, max(run_ts)::DATE, INTERVAL 1 DAY))::DATE
               AS market_date
    FROM scraped_jobs
)
SELECT market_date, count(*) FILTER (started_at::DATE = market_date) AS opened,
       count(*) FILTER (ended_at::DATE = market_date) AS ended, count(started_at) AS open_count
FROM calendar
LEFT JOIN {{listing_spells}} ON market_date BETWEEN started_at::DATE AND ended_at::DATE
GROUP BY market_date
