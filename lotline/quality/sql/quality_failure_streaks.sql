WITH ordered AS (
    SELECT *, lead(event_ts) OVER series AS next_ts, row_number() OVER series AS position,
           row_number() OVER (PARTITION BY dataset, expectation_type, column_name, success ORDER BY event_ts, run_id)
               AS position_among_alike
    FROM (SELECT DISTINCT * FROM quality_events WHERE success IS NOT NULL)
    WINDOW series AS (PARTITION BY dataset, expectation_type, column_name ORDER BY event_ts, run_id)
)
SELECT dataset, expectation_type, column_name, first(run_id ORDER BY position) AS first_run_id,
       min(event_ts) AS started_at, count(*) AS failed_runs, max(unexpected_count) AS peak_count,
       last(next_ts ORDER BY position) AS recovered_at
FROM ordered WHERE NOT success GROUP BY 1, 2, 3, position - position_among_alike
