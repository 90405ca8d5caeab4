WITH arrivals AS (
    SELECT listing_id, {{utc_day received_at}} AS arrival_date, {{real_day change_date}} AS day,
           max(day) OVER (PARTITION BY listing_id ORDER BY received_at, update_id) AS newest
    FROM listing_updates
)
SELECT arrival_date, count(*) AS update_count, count(*) - count(day) AS undated_count,
       count(*) FILTER (arrival_date > day) AS late_count, max(arrival_date - day)::INT AS max_delay_days,
       count(*) FILTER (listing_id > 0 AND newest > day) AS outdated_count
FROM arrivals GROUP BY 1
