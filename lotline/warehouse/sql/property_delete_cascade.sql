WITH judged AS (
    SELECT city, EXISTS (SELECT 1 FROM listings WHERE listing_id = p.id_property)
                 OR EXISTS (SELECT 1 FROM listing_updates WHERE listing_id = p.id_property) AS kept,
           (SELECT count(*) FROM stored_price_history h WHERE h.id_property = p.id_property) AS n
    FROM stored_property p
)
SELECT city, count(*) FILTER (kept) AS properties_kept, count(*) FILTER (NOT kept) AS properties_deleted,
       sum(if(kept, n, 0))::BIGINT AS history_kept, sum(if(kept, 0, n))::BIGINT AS history_deleted
FROM judged GROUP BY 1
