WITH seen AS (
    SELECT coalesce({{enum_label transaction_type}}, 'unknown') AS deal,
           coalesce({{enum_label item_type}}, 'unknown') AS type,
           coalesce({{enum_label item_subtype}}, 'unknown') AS subtype
    FROM listing_updates WHERE listing_id > 0
), types AS (
    SELECT id_item_type AS id, libelle_item_ty AS label, false AS is_new FROM stored_item_type
    UNION ALL
    SELECT (SELECT coalesce(max(id_item_type), 0) FROM stored_item_type) + row_number() OVER (ORDER BY type), type, true
    FROM (SELECT type FROM seen EXCEPT SELECT libelle_item_ty FROM stored_item_type)
)
SELECT 'item_type' AS dimension, id, label, NULL::BIGINT AS parent_id, is_new FROM types
UNION ALL SELECT 'transaction_type', *, NULL, false FROM stored_transaction_type
UNION ALL SELECT 'item_sub_type', *, false FROM stored_item_sub_type
UNION ALL
SELECT 'transaction_type', (SELECT coalesce(max(id_transaction_type), 0) FROM stored_transaction_type)
           + row_number() OVER (ORDER BY deal), deal, NULL, true
FROM (SELECT deal FROM seen EXCEPT SELECT libelle_transaction_type FROM stored_transaction_type)
UNION ALL
SELECT 'item_sub_type', (SELECT coalesce(max(id_item_sub_type), 0) FROM stored_item_sub_type)
           + row_number() OVER (ORDER BY subtype, parent_id), subtype, parent_id, true
FROM (SELECT subtype, (SELECT min(id) FROM types WHERE label = type) AS parent_id FROM seen
      EXCEPT SELECT libelle_item_sub_type, id_item_type FROM stored_item_sub_type)
