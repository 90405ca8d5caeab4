SELECT column_name, count(value) AS non_null_count, count(DISTINCT value) AS distinct_count,
       distinct_count / nullif(non_null_count, 0) AS distinct_share,
       non_null_count = 0 OR (CASE WHEN high = 1 THEN distinct_share ELSE distinct_count END) BETWEEN low AND high
           AS success
FROM ({{listing_cells}})
JOIN (VALUES ('transaction_type', 2, 4), ('item_type', 2, 20), ('item_subtype', 2, 100), ('city', 100, 40000),
             ('zipcode', 100, 7000), ('listing_id', 0.9, 1), ('description_fr', 0.2, 1))
    AS bounds(column_name, low, high) USING (column_name)
GROUP BY column_name, low, high
