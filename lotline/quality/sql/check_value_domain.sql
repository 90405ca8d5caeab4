WITH judged AS (
    SELECT transaction_type IN ('TRANSACTION_TYPE.SELL', 'TRANSACTION_TYPE.RENT') AS deal_in_set,
           has_garden IN ('True', 'False') AS garden_in_set, price NOT IN (-1, 0, 1, 9999999999) AS price_not_in_set,
           room_count BETWEEN 1 AND 30 AS rooms_between, build_year BETWEEN 1000 AND 2030 AS year_between,
           site_area IS NULL AS site_area_null
    FROM listings
)
SELECT *, 100 * unexpected_count <= considered_count * CASE check_name
    WHEN 'deal_in_set' THEN 10 WHEN 'price_not_in_set' THEN 2 WHEN 'rooms_between' THEN 2
    WHEN 'site_area_null' THEN 50 ELSE 0 END AS success
FROM ({{row_check_results}})
