WITH sightings AS (
    SELECT listing_id, export_date, {{real_day start_date}} AS started,
           coalesce({{enum_label transaction_type}}, 'unknown') AS deal,
           coalesce({{enum_label item_type}}, 'unknown') AS kind
    FROM listing_sightings WHERE listing_id > 0
), spans AS (
    SELECT deal, kind, min(export_date) OVER advert AS first_seen, export_date AS last_seen,
           least(first_seen, min(started) OVER advert) AS origin
    FROM sightings WINDOW advert AS (PARTITION BY listing_id)
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY export_date DESC, deal, kind) = 1
), adverts AS (
    SELECT deal, kind, first_seen - origin AS entry, last_seen - origin + 1 AS duration,
           (SELECT max(export_date) FROM listing_sightings) - last_seen < 7 AS censored
    FROM spans
), steps AS (
    SELECT deal AS transaction_type, kind AS item_type, days::INT AS days_online,
           count(*) FILTER (entry < days AND days <= duration) AS at_risk,
           count(*) FILTER (duration = days AND NOT censored) AS ended_count,
           count(*) FILTER (duration = days AND censored) AS censored_count
    FROM (SELECT DISTINCT deal, kind, duration AS days FROM adverts) JOIN adverts USING (deal, kind) GROUP BY ALL
), curves AS (
    SELECT *, product(1 - ended_count / at_risk)
                  OVER (PARTITION BY transaction_type, item_type ORDER BY days_online) AS share_online
    FROM steps
)
SELECT *, min(days_online) FILTER (share_online < 0.500000001)
              OVER (PARTITION BY transaction_type, item_type) AS median_days
FROM curves
