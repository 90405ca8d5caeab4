SELECT update_id, listing_id, p.id_property IS NOT NULL AS is_known, p.price AS stored_price,
       (u.price - p.price)::DECIMAL(15,2) AS price_change, item_type,
       (SELECT min(id_item_type) FROM stored_item_type WHERE libelle_item_ty = item_type) AS id_item_type
FROM ({{cleaned listing_updates}}) u LEFT JOIN stored_property p ON p.id_property = u.listing_id
