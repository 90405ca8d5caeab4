WITH judged AS (
    SELECT length(description_fr) BETWEEN 20 AND 2000 AS description_length,
           NOT (contains(description_fr, '<br>') OR contains(description_fr, '&nbsp;')) AS description_no_markup,
           regexp_full_match(zipcode, '[0-9]{5}( CEDEX)?') AS zipcode_any_pattern,
           city = trim(city, ' ' || chr(9)) AS city_no_outer_space,
           CASE WHEN start_date IS NOT NULL THEN {{real_day start_date}} IS NOT NULL END AS start_date_format,
           CASE WHEN change_date IS NOT NULL THEN {{real_day change_date}} IS NOT NULL END AS change_date_format
    FROM listings
)
SELECT *, unexpected_count = 0 AS success FROM ({{row_check_results}})
