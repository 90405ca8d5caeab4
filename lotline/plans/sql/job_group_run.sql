WITH silver AS ({{silver_listings_job}})
SELECT 'silver' AS job_name, 1 AS run_position, 'Success' AS status, count(*) AS rows_written FROM silver
UNION ALL SELECT 'missing_input', 2, 'Fails', NULL
UNION ALL
SELECT 'gold', 3, 'Success',
       count(*) + (SELECT count(*) FROM ({{gold_dimensions}})) + (SELECT count(*) FROM ({{gold_price_history}}))
FROM silver
UNION ALL SELECT 'city_counts', 4, 'Success', count(DISTINCT city) FROM silver
