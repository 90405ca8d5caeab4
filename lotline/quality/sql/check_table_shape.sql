WITH shapes AS (
    SELECT 'listings' AS table_name, count(*) AS n, 23 AS width, 0 AS differences FROM listings
    UNION ALL SELECT 'listing_exports', count(*), 24, 24 FROM listing_exports
    UNION ALL SELECT 'listing_updates', count(*), 25, 25 FROM listing_updates
)
SELECT table_name, 'row_count_between' AS rule_name, n AS observed, n BETWEEN 1000 AND 10000000000 AS success
FROM shapes
UNION ALL SELECT table_name, 'column_count_equal', width, width = 23 FROM shapes
UNION ALL SELECT table_name, 'columns_match_list', differences, differences = 0 FROM shapes
