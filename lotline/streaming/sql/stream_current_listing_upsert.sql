SELECT listing_id, update_id, day AS change_date, price, city, zipcode,
       count(*) OVER (PARTITION BY listing_id) AS update_count
FROM (SELECT *, {{real_day change_date}} AS day FROM listing_updates WHERE listing_id > 0)
QUALIFY 1 = row_number() OVER (PARTITION BY listing_id ORDER BY day DESC NULLS LAST, received_at DESC, update_id DESC)
