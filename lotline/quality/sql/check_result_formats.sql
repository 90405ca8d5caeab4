WITH failing AS (
    SELECT 'listing_id' AS column_name, count(*) AS n FROM listings
    WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING n > 1
    UNION ALL
    SELECT 'zipcode', count(*) FROM listings
    WHERE zipcode <> '' AND NOT regexp_matches(zipcode, '^[0-9]{5}') GROUP BY zipcode
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC) <= 20 AS is_top FROM failing
), totals AS (
    SELECT column_name, coalesce(sum(n), 0)::BIGINT AS all_rows, count(n) AS all_values,
           (count(n) FILTER (is_top))::INT AS top_values, coalesce(sum(n) FILTER (is_top), 0)::BIGINT AS top_rows
    FROM (VALUES ('listing_id'), ('zipcode')) AS checked(column_name) LEFT JOIN ranked USING (column_name) GROUP BY 1
)
SELECT column_name, result_format, all_rows AS unexpected_count, top_values AS sample_size,
       if(result_format = 'BASIC', NULL, top_values) AS top_values,
       if(result_format = 'BASIC', NULL, top_rows) AS top_rows,
       if(result_format = 'COMPLETE', all_rows, NULL) AS listed_rows,
       if(result_format = 'COMPLETE', all_values, NULL) AS listed_values
FROM (SELECT *, unnest(['BASIC', 'SUMMARY', 'COMPLETE']) AS result_format FROM totals)
