WITH calendar AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE AS export_date
    FROM listing_exports
), counted AS (
    SELECT c.export_date, count(e.export_date) AS row_count,
           count(e.export_date) - count(*) FILTER (regexp_matches(zipcode, '^[0-9]{5}')) AS bad_zipcode_count
    FROM calendar c LEFT JOIN listing_exports e ON c.export_date = e.export_date GROUP BY 1
), compared AS (
    SELECT *, (SELECT arg_max(b.row_count, b.export_date) FROM counted b
               WHERE b.export_date < a.export_date AND b.row_count > 0) AS previous_count
    FROM counted a
), judged AS (
    SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 10 * row_count < 7 * previous_count THEN 'too_small'
                   WHEN 100 * bad_zipcode_count > 15 * row_count THEN 'bad_zipcodes' ELSE 'published' END AS verdict
    FROM compared
)
SELECT *, max(export_date) FILTER (verdict = 'published') OVER (ORDER BY export_date) AS served_date FROM judged
