SELECT record_id, file_name, record_no, CASE WHEN len(f) = 23 THEN 'bad_value' ELSE 'field_count' END AS reason,
       len(f)::INT AS field_count,
       CASE WHEN len(f) <> 23 THEN NULL
            WHEN f[1] IS NOT NULL AND listing_id IS NULL THEN 'listing_id'
            WHEN f[7] IS NOT NULL AND price IS NULL THEN 'price'
            WHEN f[9] IS NOT NULL AND site_area IS NULL THEN 'site_area'
            WHEN f[10] IS NOT NULL AND floor IS NULL THEN 'floor'
            WHEN f[11] IS NOT NULL AND room_count IS NULL THEN 'room_count'
            WHEN f[12] IS NOT NULL AND balcony_count IS NULL THEN 'balcony_count'
            WHEN f[13] IS NOT NULL AND terrace_count IS NULL THEN 'terrace_count'
            WHEN f[19] IS NOT NULL AND build_year IS NULL THEN 'build_year'
            WHEN f[20] IS NOT NULL AND terrace_area IS NULL THEN 'terrace_area' END AS first_bad_column
FROM ({{typed_csv_records}}) WHERE field_count <> 23 OR first_bad_column IS NOT NULL
