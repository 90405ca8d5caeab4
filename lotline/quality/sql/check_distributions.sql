WITH types AS (
    SELECT item_type IN ('ITEM_TYPE.APARTMENT', 'ITEM_TYPE.HOUSE', 'ITEM_TYPE.LAND') AS is_main, count(*) AS n
    FROM listings WHERE item_type IS NOT NULL GROUP BY item_type
), rooms AS (
    SELECT CASE WHEN room_count < 3 THEN 0.3 WHEN room_count < 5 THEN 0.45 ELSE 0.25 END AS q,
           count(*) / sum(count(*)) OVER () AS p
    FROM listings WHERE room_count IS NOT NULL GROUP BY 1
)
SELECT 'median_price' AS check_name, 'price' AS column_name, median(price::DOUBLE) AS observed,
       (observed BETWEEN 50000 AND 500000) IS NOT FALSE AS success
FROM listings
UNION ALL
SELECT 'site_area_deciles', 'site_area', low, (low BETWEEN 50 AND 500 AND high BETWEEN 500 AND 5000) IS NOT FALSE
FROM (SELECT quantile_cont(site_area::DOUBLE, 0.1) AS low, quantile_cont(site_area::DOUBLE, 0.9) AS high FROM listings)
UNION ALL SELECT 'main_types_occur', 'item_type', 3 - count(*), count(*) = 3 FROM types WHERE is_main
UNION ALL SELECT 'main_type_leads', 'item_type', max(n), first(is_main ORDER BY n DESC, is_main) IS NOT FALSE FROM types
UNION ALL SELECT 'room_mix', 'room_count', sum(p * ln(p / q)), (sum(p * ln(p / q)) <= 0.1) IS NOT FALSE FROM rooms
