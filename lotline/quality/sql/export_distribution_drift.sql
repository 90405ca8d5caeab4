WITH binned AS (
    FROM (SELECT export_date, (CASE WHEN price <= 0 THEN 0 ELSE length(price::VARCHAR) END)::VARCHAR AS price,
                 room_count::VARCHAR AS room_count, zipcode[:1] AS zipcode FROM listing_exports)
    UNPIVOT INCLUDE NULLS (bin FOR column_name IN (price, room_count, zipcode))
), days AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date FROM listing_exports GROUP BY 1
), counts AS (
    SELECT d.export_date, column_name, previous_date, bin, count(*) FILTER (b.export_date = d.export_date) + 1 AS a,
           count(*) FILTER (b.export_date = previous_date) + 1 AS b
    FROM days d JOIN binned b ON b.export_date IN (d.export_date, previous_date)
    WHERE previous_date IS NOT NULL GROUP BY 1, 2, 3, 4
), shares AS (
    SELECT *, a / sum(a) OVER comparison AS p, b / sum(b) OVER comparison AS q
    FROM counts WINDOW comparison AS (PARTITION BY export_date, column_name)
)
SELECT export_date, column_name, previous_date, count(*)::INT AS bin_count,
       sum((p - q) * ln(p / q)) AS stability_index, stability_index > 0.2 AS drifted
FROM shares GROUP BY 1, 2, 3
