WITH per_listing AS (
    SELECT count(*) AS n, count(DISTINCT price) AS prices FROM listings WHERE listing_id > 0 GROUP BY listing_id
)
SELECT 'by_rows' AS output_name, n AS bucket, count(*) AS listing_count, sum(n)::BIGINT AS row_count
FROM per_listing GROUP BY n
UNION ALL SELECT 'by_prices', prices, count(*), sum(n)::BIGINT FROM per_listing GROUP BY prices
