SELECT window_start, check_name, count(*) AS element_count, count(*) FILTER (fails) AS unexpected_count,
       unexpected_count = 0 AS success
FROM (
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS window_start,
           listing_id IS NULL AS listing_id_not_null, price IS NULL AS price_not_null, city IS NULL AS city_not_null,
           NOT regexp_matches(zipcode, '^[0-9]{5}') AS zipcode_pattern
    FROM listing_updates
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE window_start)))
GROUP BY 1, 2
