SELECT check_name, count(*) AS element_count, count(passes) AS considered_count,
       count(*) FILTER (NOT passes) AS unexpected_count,
       100.0 * unexpected_count / nullif(considered_count, 0) AS unexpected_percent
FROM judged UNPIVOT INCLUDE NULLS (passes FOR check_name IN (COLUMNS(*))) GROUP BY 1
