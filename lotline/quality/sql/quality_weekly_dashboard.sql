WITH events AS (
    SELECT DISTINCT *, date_trunc('week', {{utc_day event_ts}})::DATE AS week_start FROM quality_events
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY week_start, dataset, expectation_type, column_name) AS series FROM events
), entries AS (
    SELECT series, entry.value AS value, sum(entry.count) AS n
    FROM (SELECT series, unnest(partial_unexpected_counts) AS entry FROM numbered)
    WHERE entry.value IS NOT NULL AND entry.count IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, dataset, expectation_type, column_name, count(*) AS event_count,
       count(*) FILTER (NOT success) AS failed_count, count(*) - count(success) AS unmeasured_count,
       (sum(unexpected_count) FILTER (element_count IS NOT NULL))::BIGINT AS unexpected_total,
       (sum(element_count) FILTER (unexpected_count IS NOT NULL))::BIGINT AS element_total,
       100.0 * unexpected_total / nullif(element_total, 0) AS weighted_percent, any_value(commonest) AS top_value
FROM numbered
LEFT JOIN (SELECT series, first(value ORDER BY n DESC, value) AS commonest FROM entries GROUP BY 1) USING (series)
GROUP BY 1, 2, 3, 4
