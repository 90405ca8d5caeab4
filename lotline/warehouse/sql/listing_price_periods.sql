WITH starts AS (
    SELECT listing_id, day, min(price) AS lowest FROM ({{all_dated_prices}}) WHERE price > 0 GROUP BY 1, 2
    QUALIFY lowest IS DISTINCT FROM lag(lowest) OVER (PARTITION BY listing_id ORDER BY day)
)
SELECT listing_id, (row_number() OVER by_day)::INT AS period_no, day AS valid_from, lead(day) OVER by_day AS valid_to,
       lowest AS price, lag(lowest) OVER by_day AS previous_price
FROM starts WINDOW by_day AS (PARTITION BY listing_id ORDER BY day)
