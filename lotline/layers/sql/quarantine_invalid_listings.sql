WITH judged AS (
    SELECT *, coalesce(listing_id <= 0, true) AS bad_id, coalesce(price <= 0, true) AS bad_price,
           {{real_day change_date}} IS NULL AS bad_date
    FROM listings
), explained AS (
    SELECT listing_id, change_date, price, city, zipcode,
           concat_ws(',', CASE WHEN bad_id THEN 'bad_id' END, CASE WHEN bad_price THEN 'bad_price' END,
               CASE WHEN bad_date THEN 'bad_change_date' END,
               CASE WHEN zipcode IS NULL OR NOT regexp_matches(zipcode, '^[0-9]{5}') THEN 'bad_zipcode' END,
               CASE WHEN NOT (bad_id OR bad_price OR bad_date) AND EXISTS (
                   SELECT 1 FROM judged other WHERE other.listing_id = judged.listing_id
                       AND other.change_date = judged.change_date AND other.price > 0 AND other.price <> judged.price)
               THEN 'price_conflict' END) AS reasons
    FROM judged
)
SELECT * FROM explained WHERE reasons <> ''
