WITH judged AS (
    SELECT {{real_day change_date}} >= {{real_day start_date}} AS change_not_before_start,
           site_area >= terrace_area AS site_covers_terrace,
           CASE WHEN listing_id IS NOT NULL OR change_date IS NOT NULL
                THEN count(*) OVER (PARTITION BY listing_id, change_date) = 1 END AS listing_day_unique,
           CASE WHEN listing_id IS NOT NULL OR start_date IS NOT NULL OR change_date IS NOT NULL OR price IS NOT NULL
                THEN count(*) OVER (PARTITION BY listing_id, start_date, change_date, price) = 1 END AS version_unique
    FROM listings
)
SELECT *, unexpected_count = 0 AS success FROM ({{row_check_results}})
