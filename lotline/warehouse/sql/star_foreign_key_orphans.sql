SELECT child_table, child_column, missing_id, count(*) AS child_rows
FROM (
    SELECT 'stored_item_sub_type' AS child_table, 'id_item_type' AS child_column, id_item_type AS missing_id
    FROM stored_item_sub_type ANTI JOIN stored_item_type USING (id_item_type)
    UNION ALL SELECT 'stored_property', 'id_transaction_type', id_transaction_type
    FROM stored_property ANTI JOIN stored_transaction_type USING (id_transaction_type)
    UNION ALL SELECT 'stored_property', 'id_item_type', id_item_type
    FROM stored_property ANTI JOIN stored_item_type USING (id_item_type)
    UNION ALL SELECT 'stored_property', 'id_item_sub_type', id_item_sub_type
    FROM stored_property ANTI JOIN stored_item_sub_type USING (id_item_sub_type)
    UNION ALL SELECT 'stored_price_history', 'id_property', id_property
    FROM stored_price_history ANTI JOIN stored_property USING (id_property)
)
WHERE missing_id IS NOT NULL GROUP BY ALL
