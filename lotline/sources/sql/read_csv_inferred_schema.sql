WITH cells AS (
    SELECT record_no, unnest(f) AS value, generate_subscripts(f, 1)::INT AS column_position FROM ({{csv_fields}})
), header AS (
    SELECT column_position, min(value) AS column_name FROM cells WHERE record_no = 0 GROUP BY 1
)
SELECT column_position, column_name,
       CASE WHEN count(value) = 0 THEN 'text'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'))
                THEN 'number'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN count({{real_day value}}) = count(value) THEN 'date' ELSE 'text' END AS kind,
       count(value) AS filled_count
FROM header LEFT JOIN (FROM cells WHERE record_no <> 0) USING (column_position) GROUP BY 1, 2
