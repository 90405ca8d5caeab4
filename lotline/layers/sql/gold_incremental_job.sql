WITH dimensions AS ({{dimension_extend_stable_ids}}),
dated AS (
    SELECT *, {{real_day change_date}} AS day FROM ({{cleaned listing_updates}}) WHERE day IS NOT NULL
), winners AS (
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY day DESC, received_at DESC, update_id DESC) = 1
), applied AS (
    SELECT listing_id AS id_property, {{real_day start_date}}, price::DECIMAL(14,2), {{plain_area area}},
           site_area::DECIMAL(12,2), try_cast(floor AS INT), room_count, balcony_count, terrace_count, has_garden, city,
           zipcode, has_passenger_lift, is_new_construction, build_year, try_cast(terrace_area AS DECIMAL(10,2)),
           has_cellar,
           (SELECT min(id) FROM dimensions WHERE dimension = 'transaction_type' AND label = transaction_type), type_id,
           (SELECT min(id) FROM dimensions WHERE parent_id = type_id AND label = item_subtype)
    FROM (SELECT *, (SELECT min(id) FROM dimensions WHERE dimension = 'item_type' AND label = item_type) AS type_id
          FROM winners)
    WHERE NOT EXISTS (FROM stored_price_history h JOIN stored_property USING (id_property)
                      WHERE h.id_property = listing_id AND h.change_date > day)
), points AS (
    SELECT id_property, change_date, change_price FROM stored_price_history
), history AS (
    FROM points UNION ALL (SELECT listing_id, day, price FROM dated WHERE price IS NOT NULL EXCEPT FROM points)
)
SELECT *, (SELECT count(*) FROM history WHERE history.id_property = merged.id_property) AS history_rows
FROM (FROM stored_property ANTI JOIN applied USING (id_property) UNION ALL FROM applied) AS merged
