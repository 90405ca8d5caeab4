WITH usable AS (
    FROM stored_price_history JOIN stored_property USING (id_property)
    WHERE change_date IS NOT NULL AND change_price > 0
), month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(change_date)), max(change_date), INTERVAL 1 MONTH)))
        AS month_end
    FROM usable
), standing AS (
    FROM month_ends JOIN usable ON change_date BETWEEN month_end - 180 AND month_end
    QUALIFY 1 = row_number() OVER (PARTITION BY month_end, id_property ORDER BY change_date DESC, change_price)
)
SELECT month_end, city, id_transaction_type, count(*) AS property_count, sum(change_price) AS price_sum
FROM standing GROUP BY ALL
