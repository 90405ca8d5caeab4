SELECT * REPLACE (
    nullif(transaction_type, '') AS transaction_type, nullif(item_type, '') AS item_type,
    nullif(item_subtype, '') AS item_subtype, nullif(start_date, '') AS start_date,
    nullif(change_date, '') AS change_date, nullif(area, '') AS area, nullif(has_garden, '') AS has_garden,
    nullif(city, '') AS city, nullif(zipcode, '') AS zipcode, nullif(has_passenger_lift, '') AS has_passenger_lift,
    nullif(is_new_construction, '') AS is_new_construction, nullif(has_cellar, '') AS has_cellar,
    nullif(is_furnished, '') AS is_furnished, nullif(description_fr, '') AS description_fr)
FROM $input
