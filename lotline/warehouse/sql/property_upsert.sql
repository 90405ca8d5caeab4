WITH winners AS (
    SELECT listing_id AS id_property, price::DECIMAL(14,2) AS price, room_count, coalesce(city, 'unknown') AS city,
           coalesce(zipcode, 'unknown') AS zipcode, {{real_day change_date}} AS last_change_date
    FROM listing_updates WHERE listing_id > 0 AND last_change_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id ORDER BY last_change_date DESC, received_at DESC, update_id DESC)
)
SELECT w.*, CASE WHEN s.id_property IS NULL THEN 'inserted'
                 WHEN (w.price, w.room_count, w.city, w.zipcode) IS DISTINCT FROM
                      (s.price, s.room_count, s.city, s.zipcode) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM winners w LEFT JOIN stored_property s ON s.id_property = w.id_property
UNION ALL
SELECT id_property, price, room_count, city, zipcode, NULL, 'untouched'
FROM stored_property ANTI JOIN winners USING (id_property)
