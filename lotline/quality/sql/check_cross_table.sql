WITH ids AS (
    SELECT 'listings' AS name, listing_id AS id FROM listings
    UNION ALL SELECT 'listing_exports', listing_id FROM listing_exports
    UNION ALL SELECT 'listing_updates', listing_id FROM listing_updates
    UNION ALL SELECT 'stored_property', id_property FROM stored_property
), counted AS (
    SELECT *, (SELECT count(*) FROM ids WHERE name = left_table) AS left_rows,
           (SELECT count(*) FROM ids WHERE name = right_table) AS right_rows,
           (SELECT [count(id), count(DISTINCT id)] FROM ids a WHERE name = left_table
               AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.name = right_table AND b.id = a.id)) AS missing
    FROM (VALUES ('listing_updates', 'listings'), ('listing_exports', 'listings'), ('listings', 'stored_property'))
        AS pairs(left_table, right_table)
)
SELECT * EXCLUDE (missing), left_rows = right_rows AS same_row_count, missing[1] AS unexpected_count,
       missing[2] AS missing_ids, missing[1] = 0 AS contained
FROM counted
