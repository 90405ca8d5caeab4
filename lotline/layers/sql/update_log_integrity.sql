WITH steps AS (
    SELECT *, lag(update_id) OVER log AS previous_id, lag(received_at) OVER log AS previous_arrival
    FROM listing_updates WINDOW log AS (ORDER BY update_id)
)
SELECT {{utc_day received_at}} AS arrival_date, count(*) AS update_count,
       coalesce(sum(update_id - previous_id - 1), 0)::BIGINT AS missing_count,
       min(previous_id + 1) FILTER (update_id > previous_id + 1) AS first_missing_id,
       count(*) FILTER (received_at < previous_arrival) AS overtaking_count
FROM steps GROUP BY 1
