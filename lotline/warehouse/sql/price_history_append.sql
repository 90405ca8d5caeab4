SELECT *, false AS is_new FROM stored_price_history
UNION ALL
SELECT (SELECT coalesce(max(id_historique_price), 0) FROM stored_price_history)
           + row_number() OVER (ORDER BY listing_id, day, price), *, true
FROM ({{all_dated_prices}} EXCEPT SELECT id_property, change_date, change_price FROM stored_price_history)
