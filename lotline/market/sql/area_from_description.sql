WITH areas AS (
    SELECT listing_id, change_date, {{plain_area area}} AS declared_area,
           try_cast(replace(regexp_extract(description_fr, '([0-9]+([.,][0-9]+)?) ?m(2|²)', 1), ',', '.')
               AS DECIMAL(10,2)) AS stated_area
    FROM listings WHERE listing_id > 0
)
SELECT *, CASE WHEN declared_area IS NULL OR declared_area <= 0 THEN 'recovered'
               WHEN abs(declared_area - stated_area) <= 0.1 * stated_area THEN 'agrees' ELSE 'conflicts' END AS verdict
FROM areas WHERE stated_area > 0
