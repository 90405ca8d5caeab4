WITH numbers AS (
    SELECT column_name, try_cast(value AS DOUBLE) AS x FROM ({{listing_cells}})
    WHERE column_name IN ('price', 'site_area', 'floor', 'room_count', 'build_year')
)
SELECT column_name, count(x) AS non_null_count, min(x) AS min_value, max(x) AS max_value, sum(x) AS sum_value,
       avg(x) AS mean_value, stddev_samp(x) AS stddev_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99,
       coalesce(CASE column_name WHEN 'price' THEN p50 BETWEEN 50000 AND 500000
                    WHEN 'site_area' THEN mean_value BETWEEN 100 AND 5000 WHEN 'floor' THEN max_value <= 60
                    WHEN 'room_count' THEN stddev_value <= 3 ELSE min_value >= 1000 END, true) AS success
FROM numbers GROUP BY 1
