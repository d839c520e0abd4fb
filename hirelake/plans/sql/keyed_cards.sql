WITH unkeyed AS (SELECT DISTINCT * FROM scraped_jobs) FROM {{keyed_rows}}
