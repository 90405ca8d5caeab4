WITH cuts AS (
    SELECT id_property, change_date - start_date AS days, min(change_price) AS lowest
    FROM stored_price_history JOIN stored_property USING (id_property)
    WHERE change_price > 0 AND change_date >= start_date GROUP BY 1, 2
    QUALIFY lowest < lag(lowest) OVER (PARTITION BY id_property ORDER BY days)
)
SELECT date_trunc('month', start_date)::DATE AS start_month, id_transaction_type, count(*) AS property_count,
       count(wait) AS cut_count, count(*) FILTER (wait <= 30) AS cut_within_30,
       count(*) FILTER (wait <= 90) AS cut_within_90, median(wait) AS median_wait
FROM stored_property LEFT JOIN (SELECT id_property, min(days) AS wait FROM cuts GROUP BY 1) USING (id_property)
WHERE start_date IS NOT NULL GROUP BY 1, 2
