WITH keys AS (
    SELECT 'stored_transaction_type' AS table_name, 'id_transaction_type' AS column_names, id_transaction_type AS id
    FROM stored_transaction_type
    UNION ALL SELECT 'stored_item_type', 'id_item_type', id_item_type FROM stored_item_type
    UNION ALL SELECT 'stored_item_sub_type', 'id_item_sub_type', id_item_sub_type FROM stored_item_sub_type
    UNION ALL SELECT 'stored_property', 'id_property', id_property FROM stored_property
    UNION ALL SELECT 'stored_price_history', 'id_historique_price', id_historique_price FROM stored_price_history
), required AS (
    SELECT 'stored_item_sub_type' AS table_name, 'id_item_type' AS column_names, id_item_type IS NULL AS broken
    FROM stored_item_sub_type
    UNION ALL
    SELECT 'stored_property', unnest(['id_transaction_type', 'id_item_type', 'id_item_sub_type']),
           unnest([id_transaction_type IS NULL, id_item_type IS NULL, id_item_sub_type IS NULL])
    FROM stored_property
    UNION ALL
    SELECT 'stored_price_history', unnest(['id_property', 'change_date', 'change_price']),
           unnest([id_property IS NULL, change_date IS NULL, change_price IS NULL])
    FROM stored_price_history
), judged AS (
    SELECT table_name, 'primary_key' AS constraint_kind, column_names,
           id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1 AS broken
    FROM keys
    UNION ALL SELECT table_name, 'not_null', column_names, broken FROM required
    UNION ALL
    SELECT 'stored_item_sub_type', 'unique', 'id_item_type,libelle_item_sub_type',
           count(id_item_type || libelle_item_sub_type) OVER (PARTITION BY id_item_type, libelle_item_sub_type) > 1
    FROM stored_item_sub_type
)
SELECT table_name, constraint_kind, column_names, count(*) AS row_count, count(*) FILTER (broken) AS violating_rows
FROM judged GROUP BY ALL
