WITH usable AS (
    SELECT listing_id, coalesce(start_date, 'unknown') AS start_date, coalesce(city, 'unknown') AS city, price
    FROM listings WHERE listing_id > 0
)
SELECT a.listing_id, start_date, city, count(*) AS pair_count,
       count(*) FILTER (b.listing_id <> a.listing_id) AS foreign_pair_count,
       count(DISTINCT b.listing_id) FILTER (b.listing_id <> a.listing_id) AS other_listings,
       min(b.price) FILTER (b.listing_id <> a.listing_id) AS min_other_price,
       max(b.price) FILTER (b.listing_id <> a.listing_id) AS max_other_price
FROM usable a JOIN usable b USING (start_date, city) GROUP BY 1, 2, 3
