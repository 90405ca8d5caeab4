WITH raw AS ({{empty_as_null listings}}), cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (item_subtype, description_fr))::VARCHAR FROM raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT 'expect_column_values_to_not_be_null' AS expectation_type, column_name, count(*) AS element_count,
           count(*) - count(value) AS unexpected_count, count(*) AS divisor
    FROM cells GROUP BY column_name
    UNION ALL
    SELECT 'expect_column_values_to_be_unique', 'listing_id', count(*), count(listing_id) FILTER (copies > 1),
           count(listing_id)
    FROM (SELECT listing_id, count(*) OVER (PARTITION BY listing_id) AS copies FROM raw)
    UNION ALL
    SELECT 'expect_column_values_to_match_regex', 'zipcode', count(*),
           count(*) FILTER (NOT regexp_matches(zipcode, '^[0-9]{5}')), count(zipcode)
    FROM raw
)
SELECT 'listing_raw' AS dataset, * EXCLUDE (divisor),
       100.0 * unexpected_count / nullif(divisor, 0) AS unexpected_percent, unexpected_count = 0 AS success,
       bool_and(unexpected_count = 0) OVER (PARTITION BY expectation_type) AS success_overall
FROM counts
