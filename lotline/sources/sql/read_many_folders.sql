SELECT export_date, city, count(*) AS row_count, count(DISTINCT listing_id) AS listing_count, sum(price) AS price_sum
FROM listing_exports GROUP BY ALL
