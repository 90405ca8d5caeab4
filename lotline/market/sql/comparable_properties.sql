WITH offers AS (FROM stored_property WHERE price > 0 AND area > 0 AND regexp_full_match(zipcode, '[0-9]{5}'))
SELECT a.id_property,
       row_number() OVER (PARTITION BY a.id_property ORDER BY abs(a.area - b.area), b.id_property)::INT
           AS comparable_rank,
       b.id_property AS comparable_id, abs(a.area - b.area)::DECIMAL(10,2) AS area_gap, b.price AS comparable_price
FROM offers a JOIN offers b USING (zipcode, id_transaction_type, id_item_type)
WHERE a.id_property <> b.id_property QUALIFY comparable_rank <= 5
