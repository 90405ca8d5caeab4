WITH judged AS (
    SELECT CASE WHEN ends_with(transaction_type, 'SELL') THEN price BETWEEN 5000 AND 20000000
                WHEN ends_with(transaction_type, 'RENT') THEN price BETWEEN 20 AND 50000 END AS price,
           balcony_count <= room_count AS balcony_count, terrace_count <= room_count AS terrace_count
    FROM listings
)
SELECT CASE check_name WHEN 'price' THEN 'price_fits_deal' ELSE 'at_most_rooms' END AS rule_name,
       check_name AS column_name, * EXCLUDE (check_name), 100 * unexpected_count <= considered_count AS success
FROM ({{row_check_results}})
