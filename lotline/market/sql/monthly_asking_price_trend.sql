WITH lowest AS (
    SELECT zipcode[:2] AS department, date_trunc('month', {{real_day change_date}})::DATE AS month_start, listing_id,
           min(price)::DOUBLE AS lowest_price
    FROM listings
    WHERE listing_id > 0 AND price > 0 AND transaction_type IN ('TRANSACTION_TYPE.SELL', 'SELL')
        AND regexp_matches(zipcode, '^[0-9]{5}') AND month_start IS NOT NULL
    GROUP BY 1, 2, 3
), months AS (
    SELECT department, month_start, count(*) AS listing_count, median(lowest_price) AS median_price
    FROM lowest GROUP BY 1, 2
)
SELECT a.*, a.median_price / m.median_price AS month_ratio, a.median_price / y.median_price AS year_ratio
FROM months a
LEFT JOIN months m ON m.department = a.department AND m.month_start = a.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.department = a.department AND y.month_start = a.month_start - INTERVAL 12 MONTH
