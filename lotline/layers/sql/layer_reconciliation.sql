SELECT coalesce(nullif(city, ''), 'unknown') AS city, count(*) AS raw_rows,
       count(*) FILTER (listing_id IS NULL) AS dropped_null_id,
       count(*) FILTER (listing_id <= 0) AS dropped_bad_id,
       count(*) FILTER (listing_id > 0) AS silver_rows,
       count(*) FILTER (listing_id > 0 AND day IS NULL) AS skipped_bad_date,
       count(*) FILTER (listing_id > 0 AND day IS NOT NULL AND price IS NULL) AS skipped_no_price,
       count(*) FILTER (listing_id > 0 AND day IS NOT NULL AND price IS NOT NULL) AS history_rows,
       count(DISTINCT listing_id) FILTER (listing_id > 0) AS listing_count
FROM (SELECT *, {{real_day change_date}} AS day FROM listings) GROUP BY 1
