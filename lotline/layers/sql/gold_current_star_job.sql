SELECT listing_id AS id_property, * EXCLUDE (listing_id, listing_tech_id, change_date)
FROM ({{typed_versions}})
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id
    ORDER BY change_date DESC NULLS LAST, listing_tech_id, start_date NULLS FIRST, price NULLS FIRST,
             area NULLS FIRST, site_area NULLS FIRST, floor NULLS FIRST, room_count NULLS FIRST,
             balcony_count NULLS FIRST, terrace_count NULLS FIRST, has_garden, city, zipcode, has_passenger_lift,
             is_new_construction, build_year NULLS FIRST, terrace_area NULLS FIRST, has_cellar,
             id_transaction_type, id_item_type, id_item_sub_type)
