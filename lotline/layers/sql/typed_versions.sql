SELECT listing_id, listing_tech_id, {{real_day change_date}} AS change_date, {{real_day start_date}} AS start_date,
       price::DECIMAL(14,2) AS price, {{plain_area area}} AS area, site_area::DECIMAL(12,2) AS site_area,
       try_cast(floor AS INT) AS floor, room_count, balcony_count, terrace_count, has_garden, city, zipcode,
       has_passenger_lift, is_new_construction, build_year, try_cast(terrace_area AS DECIMAL(10,2)) AS terrace_area,
       has_cellar,
       dense_rank() OVER (ORDER BY transaction_type)::INT AS id_transaction_type,
       dense_rank() OVER (ORDER BY item_type)::INT AS id_item_type,
       dense_rank() OVER (ORDER BY item_subtype, item_type)::INT AS id_item_sub_type
FROM ({{silver_listings_job}})
