WITH pairs AS (
    SELECT zipcode, lower(trim(city, ' ')) AS city, count(DISTINCT listing_id) AS listing_count
    FROM listings WHERE listing_id > 0 AND regexp_full_match(zipcode, '[0-9]{5}') AND trim(city, ' ') <> ''
    GROUP BY 1, 2
)
SELECT *, first(city) OVER commonest AS main_city, first(listing_count) OVER commonest AS main_count
FROM pairs WINDOW commonest AS (PARTITION BY zipcode ORDER BY listing_count DESC, city) QUALIFY city <> main_city
