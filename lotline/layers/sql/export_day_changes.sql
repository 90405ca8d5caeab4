WITH days AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date FROM listing_exports GROUP BY 1
), seen AS (
    SELECT listing_id, export_date, min(price) AS price FROM listing_exports WHERE listing_id > 0 GROUP BY ALL
), changes AS (
    SELECT d.export_date, l.listing_id, d.previous_date,
           CASE WHEN l.first_day = d.export_date THEN 'new'
                WHEN n.listing_id IS NOT NULL AND o.listing_id IS NULL THEN 'returned'
                WHEN n.listing_id IS NULL AND o.listing_id IS NOT NULL THEN 'removed'
                WHEN n.price IS DISTINCT FROM o.price THEN 'repriced' END AS change_kind,
           o.price AS old_price, n.price AS new_price
    FROM days d
    JOIN (SELECT listing_id, min(export_date) AS first_day FROM seen GROUP BY 1) l ON l.first_day <= d.export_date
    LEFT JOIN seen n ON n.listing_id = l.listing_id AND n.export_date = d.export_date
    LEFT JOIN seen o ON o.listing_id = l.listing_id AND o.export_date = d.previous_date
)
SELECT * FROM changes WHERE previous_date IS NOT NULL AND change_kind IS NOT NULL
