SELECT {{version_key}} AS listing_tech_id, * REPLACE (
    coalesce({{enum_label transaction_type}}, 'unknown') AS transaction_type,
    coalesce({{enum_label item_type}}, 'unknown') AS item_type,
    coalesce({{enum_label item_subtype}}, 'unknown') AS item_subtype,
    coalesce(start_date, 'unknown') AS start_date, coalesce(change_date, 'unknown') AS change_date,
    coalesce(has_garden, 'unknown') AS has_garden, coalesce(city, 'unknown') AS city,
    coalesce(zipcode, 'unknown') AS zipcode, coalesce(has_passenger_lift, 'unknown') AS has_passenger_lift,
    coalesce(is_new_construction, 'unknown') AS is_new_construction, coalesce(has_cellar, 'unknown') AS has_cellar,
    coalesce(is_furnished, 'unknown') AS is_furnished, coalesce(description_fr, 'unknown') AS description_fr)
FROM $input WHERE listing_id > 0
