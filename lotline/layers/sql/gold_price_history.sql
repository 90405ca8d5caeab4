SELECT row_number() OVER (ORDER BY listing_id, change_date, listing_tech_id) AS id_historique_price,
       listing_id AS id_property, change_date, price AS change_price
FROM ({{typed_versions}}) WHERE change_date IS NOT NULL AND price IS NOT NULL
