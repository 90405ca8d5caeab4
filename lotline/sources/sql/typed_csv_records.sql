SELECT record_id, record_no, f, file_name, try_cast({{csv_integer 1}} AS BIGINT) AS listing_id,
       f[2] AS transaction_type, f[3] AS item_type, f[4] AS item_subtype, f[5] AS start_date, f[6] AS change_date,
       {{csv_decimal 7}} AS price, f[8] AS area, {{csv_decimal 9}} AS site_area, {{csv_decimal 10}} AS floor,
       try_cast({{csv_integer 11}} AS INT) AS room_count, try_cast({{csv_integer 12}} AS INT) AS balcony_count,
       try_cast({{csv_integer 13}} AS INT) AS terrace_count, f[14] AS has_garden, f[15] AS city, f[16] AS zipcode,
       f[17] AS has_passenger_lift, f[18] AS is_new_construction, try_cast({{csv_integer 19}} AS INT) AS build_year,
       {{csv_decimal 20}} AS terrace_area, f[21] AS has_cellar, f[22] AS is_furnished, f[23] AS description_fr
FROM ({{csv_fields}}) WHERE record_no <> 0
