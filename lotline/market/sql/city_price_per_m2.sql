SELECT city, id_item_type, count(*) FILTER (deal = 'SELL') AS sale_count, count(*) FILTER (deal = 'RENT') AS rent_count,
       median(price / area) FILTER (deal = 'SELL') AS sale_median,
       median(price / area) FILTER (deal = 'RENT') AS rent_median, 12 * rent_median / sale_median AS gross_yield
FROM stored_property JOIN stored_transaction_type AS t(id_transaction_type, deal) USING (id_transaction_type)
WHERE price > 0 AND area > 0 AND deal IN ('SELL', 'RENT') GROUP BY 1, 2
