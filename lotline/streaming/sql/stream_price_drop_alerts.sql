WITH accepted AS (
    FROM (SELECT update_id, listing_id, {{real_day change_date}} AS day, price FROM listing_updates)
    WHERE listing_id > 0 AND price > 0 AND day IS NOT NULL
    QUALIFY day = max(day) OVER (PARTITION BY listing_id ORDER BY update_id)
)
SELECT update_id, listing_id, day AS change_date,
       lag(price) OVER (PARTITION BY listing_id ORDER BY update_id) AS old_price, price AS new_price
FROM accepted QUALIFY new_price <= 0.95 * old_price
