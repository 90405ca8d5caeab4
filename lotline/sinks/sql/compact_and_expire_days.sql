WITH days AS (
    SELECT {{utc_day received_at}} AS eventdate, count(*) AS rows_before, sum(price) AS price_sum
    FROM listing_updates GROUP BY 1
)
SELECT eventdate, CASE WHEN kept THEN 'kept' ELSE 'expired' END AS outcome, rows_before,
       CASE WHEN kept THEN rows_before ELSE 0 END AS rows_after, CASE WHEN kept THEN price_sum END AS price_sum_after
FROM (SELECT *, eventdate >= max(eventdate) OVER () - 6 AS kept FROM days)
