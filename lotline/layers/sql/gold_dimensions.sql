WITH silver AS ({{silver_listings_job}})
SELECT 'transaction_type' AS dimension, row_number() OVER (ORDER BY transaction_type)::INT AS id,
       transaction_type AS label, NULL::INT AS parent_id
FROM silver GROUP BY transaction_type
UNION ALL
SELECT 'item_type', row_number() OVER (ORDER BY item_type)::INT, item_type, NULL FROM silver GROUP BY item_type
UNION ALL
SELECT 'item_sub_type', row_number() OVER (ORDER BY item_subtype, item_type)::INT, item_subtype,
       dense_rank() OVER (ORDER BY item_type)::INT
FROM silver GROUP BY item_subtype, item_type
