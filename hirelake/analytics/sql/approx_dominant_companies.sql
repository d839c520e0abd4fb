SELECT company, count(*) AS card_estimate, (sum(count(*)) OVER ())::BIGINT AS total_cards
FROM scraped_jobs WHERE company <> 'N/A'
GROUP BY company QUALIFY 100 * card_estimate >= total_cards
