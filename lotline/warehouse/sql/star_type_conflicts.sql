SELECT id_item_sub_type, p.id_item_type, count(*) AS property_count, libelle_item_sub_type AS item_subtype,
       s.id_item_type AS parent_id
FROM stored_property p JOIN stored_item_sub_type s USING (id_item_sub_type)
WHERE p.id_item_type <> s.id_item_type GROUP BY ALL
