SELECT listing_id, {{real_day change_date}} AS day, price
FROM (FROM listings UNION ALL BY NAME FROM listing_updates)
WHERE listing_id > 0 AND day IS NOT NULL AND price IS NOT NULL
