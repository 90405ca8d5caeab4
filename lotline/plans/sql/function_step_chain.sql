SELECT origin, coalesce({{enum_label item_type}}, 'unknown') AS item_type,
       CASE WHEN room_count >= 5 THEN 'large' WHEN room_count >= 3 THEN 'medium' WHEN room_count >= 1 THEN 'small'
            ELSE 'none' END AS band,
       count(*) AS row_count, count(DISTINCT listing_id) AS listing_count, sum(price) AS price_sum
FROM (SELECT 'export' AS origin, * FROM listings UNION ALL BY NAME SELECT 'update' AS origin, * FROM listing_updates)
WHERE listing_id > 0 GROUP BY 1, 2, 3
