SELECT zipcode[:2] AS department, {{enum_label transaction_type}} AS transaction_type,
       count(DISTINCT listing_id) AS listing_count, max(price) AS highest_price
FROM listings WHERE listing_id > 0 AND regexp_matches(zipcode, '^[0-9]{5}') GROUP BY 1, 2
