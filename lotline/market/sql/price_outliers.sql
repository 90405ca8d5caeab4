WITH offers AS (
    SELECT *, ((price * 100)::HUGEINT * 200 + (area * 100)::HUGEINT) // ((area * 100)::HUGEINT * 2) AS cents
    FROM stored_property
    WHERE price > 0 AND area > 0 AND city IS NOT NULL AND id_transaction_type IS NOT NULL AND id_item_type IS NOT NULL
), compared AS (
    SELECT *, count(*) OVER peers AS peer_count, median(cents::DOUBLE) OVER peers AS median_cents
    FROM offers WINDOW peers AS (PARTITION BY city, id_transaction_type, id_item_type)
)
SELECT id_property, city, (cents::BIGINT * 0.01)::DECIMAL(18,2) AS unit_price, peer_count,
       median_cents / 100 AS peer_median, CASE WHEN cents > median_cents THEN 'high' ELSE 'low' END AS direction
FROM compared WHERE peer_count >= 5 AND (cents > 3 * median_cents OR 3 * cents < median_cents)
