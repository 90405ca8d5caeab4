WITH latest AS (
    FROM stored_price_history WHERE id_property IS NOT NULL AND change_date IS NOT NULL AND change_price IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id_property ORDER BY change_date DESC, id_historique_price DESC, change_price DESC)
)
SELECT coalesce(p.id_property, h.id_property) AS id_property,
       CASE WHEN h.id_property IS NULL THEN 'no_history' WHEN p.id_property IS NULL THEN 'no_property'
            ELSE 'price_differs' END AS finding,
       price AS property_price, change_price AS history_price, change_date AS history_date
FROM stored_property p FULL JOIN latest h ON p.id_property = h.id_property WHERE (price = change_price) IS NOT TRUE
