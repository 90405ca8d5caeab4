SELECT {{version_key}} AS listing_tech_id,
       md5(concat_ws('^', nullif(city, ''), CASE WHEN trim(zipcode, ' ') <> '' THEN zipcode END)) AS place_key,
       md5(listing_id || '^listing/' || load_date) AS delivery_key,
       update_id, listing_id, city, load_date, 'listing/' || load_date AS batch_label
FROM (SELECT * REPLACE (trim(city, ' ') AS city), {{utc_day received_at}} AS load_date FROM listing_updates)
WHERE listing_id > 0
