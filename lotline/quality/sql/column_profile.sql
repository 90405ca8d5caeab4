SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count, count(value) AS distinct_count,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(n) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT column_name, value, count(*) AS n FROM ({{listing_cells}}) GROUP BY ALL) GROUP BY 1
