WITH failing AS (
    SELECT 'listing_id_unique' AS check_name, listing_id::VARCHAR AS failing_value, count(*) AS value_count
    FROM listings WHERE listing_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
    UNION ALL
    SELECT 'zipcode_pattern', zipcode, count(*) FROM listings WHERE NOT regexp_matches(zipcode, '^[0-9]{5}') GROUP BY 2
    UNION ALL
    SELECT 'area_number', area, count(*) FROM listings WHERE NOT {{is_plain_decimal area}} GROUP BY 2
)
SELECT check_name,
       row_number() OVER (PARTITION BY check_name ORDER BY value_count DESC, failing_value)::INT AS value_rank,
       failing_value, value_count, sum(value_count) OVER (PARTITION BY check_name)::BIGINT AS unexpected_count
FROM failing QUALIFY value_rank <= 20
