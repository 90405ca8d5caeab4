SELECT run_id, dataset, expectation_type, column_name, event_ts, unexpected_percent,
       median(unexpected_percent) OVER recent AS baseline_percent
FROM (SELECT DISTINCT * FROM quality_events WHERE isfinite(unexpected_percent))
WINDOW recent AS (PARTITION BY dataset, expectation_type, column_name ORDER BY event_ts, run_id
                  ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND unexpected_percent > 2 * baseline_percent + 1
