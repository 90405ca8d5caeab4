WITH labelled AS (
    SELECT coalesce(libelle_transaction_type, '(none)') AS transaction_type,
           coalesce(libelle_item_ty, '(none)') AS item_type, coalesce(libelle_item_sub_type, '(none)') AS item_subtype,
           price, (SELECT count(*) FROM stored_price_history h WHERE h.id_property = p.id_property) AS n
    FROM stored_property p
    LEFT JOIN stored_transaction_type USING (id_transaction_type)
    LEFT JOIN stored_item_type USING (id_item_type)
    LEFT JOIN stored_item_sub_type USING (id_item_sub_type)
)
SELECT (3 - grouping(transaction_type) - grouping(item_type) - grouping(item_subtype))::INT AS depth,
       transaction_type, item_type, item_subtype, count(*) AS property_count,
       avg(price) FILTER (price > 0) AS mean_price, coalesce(sum(n), 0)::BIGINT AS history_rows
FROM labelled GROUP BY ROLLUP (transaction_type, item_type, item_subtype)
