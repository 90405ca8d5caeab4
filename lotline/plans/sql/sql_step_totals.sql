SELECT grouping(city) = 1 AS is_total, city, count(*) AS history_rows, count(DISTINCT id_property) AS property_count,
       sum(change_price) AS price_sum
FROM stored_price_history JOIN stored_property USING (id_property) GROUP BY ROLLUP (city)
