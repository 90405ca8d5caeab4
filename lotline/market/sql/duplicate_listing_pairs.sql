WITH offers AS (FROM stored_property WHERE price > 0 AND area > 0 AND city <> 'unknown')
SELECT a.id_property AS first_id, b.id_property AS second_id, city, start_date,
       abs(a.area - b.area)::DECIMAL(10,2) AS area_gap, abs(a.price - b.price)::DECIMAL(14,2) AS price_gap
FROM offers a JOIN offers b USING (city, start_date, id_transaction_type, id_item_type, room_count)
WHERE a.id_property < b.id_property AND greatest(a.area, b.area) <= 1.03 * least(a.area, b.area)
    AND greatest(a.price, b.price) <= 1.05 * least(a.price, b.price)
