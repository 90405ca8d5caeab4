WITH cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (item_subtype, description_fr, eventdate))::VARCHAR FROM ({{silver_listings_job}}))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counts AS (
    SELECT 'expect_column_values_to_not_be_null' AS expectation_type, column_name, count(*) AS element_count,
           count(*) - count(value) AS unexpected_count, count(*) AS divisor
    FROM cells GROUP BY column_name
    UNION ALL
    SELECT 'expect_column_values_to_be_unique', column_name, count(*), count(value) FILTER (copies > 1), count(value)
    FROM (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies FROM cells)
    WHERE column_name IN ('listing_id', 'listing_tech_id') GROUP BY column_name
)
SELECT 'listing_silver' AS dataset, * EXCLUDE (divisor),
       100.0 * unexpected_count / nullif(divisor, 0) AS unexpected_percent, unexpected_count = 0 AS success,
       bool_and(unexpected_count = 0) OVER (PARTITION BY expectation_type) AS success_overall
FROM counts
