WITH subtypes AS (
    SELECT id_item_sub_type AS id,
           if(libelle_item_sub_type IS NULL, id,
              min(id) OVER (PARTITION BY id_item_type, libelle_item_sub_type)) AS survivor
    FROM stored_item_sub_type SEMI JOIN stored_item_type USING (id_item_type)
), properties AS (
    SELECT id_property, id, survivor
    FROM stored_property SEMI JOIN stored_transaction_type USING (id_transaction_type)
         SEMI JOIN stored_item_type USING (id_item_type) JOIN subtypes ON id_item_sub_type = id
), history AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY id_historique_price, id_property, change_date, change_price) > 1
                   THEN 'copy'
                   WHEN change_date IS NULL OR change_price IS NULL OR id_property IS NULL
                        OR id_property NOT IN (SELECT id_property FROM properties) THEN 'quarantined' END AS action
    FROM stored_price_history
), reused AS (
    FROM history WHERE action IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_historique_price ORDER BY id_property, change_date, change_price) > 1
)
SELECT 'stored_item_sub_type' AS table_name, id_item_sub_type AS row_id,
       if(id IS NULL, 'quarantined', 'merged') AS action, survivor AS new_id
FROM stored_item_sub_type LEFT JOIN subtypes ON id_item_sub_type = id WHERE id IS NULL OR id <> survivor
UNION ALL
SELECT 'stored_property', id_property, if(id IS NULL, 'quarantined', 'repointed'), survivor
FROM stored_property LEFT JOIN properties USING (id_property) WHERE id IS NULL OR id <> survivor
UNION ALL
SELECT 'stored_price_history', id_historique_price, action, NULL FROM history WHERE action IS NOT NULL
UNION ALL
SELECT 'stored_price_history', id_historique_price, 'renumbered',
       (SELECT max(id_historique_price) FROM stored_price_history)
           + row_number() OVER (ORDER BY id_historique_price, id_property, change_date, change_price)
FROM reused
