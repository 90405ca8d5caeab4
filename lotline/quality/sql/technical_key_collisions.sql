SELECT {{version_key}} AS listing_tech_id, count(*) AS row_count, count(DISTINCT whole_row) AS variant_count,
       count(DISTINCT (listing_id, start_date, change_date, price)) AS key_input_count
FROM listings AS whole_row GROUP BY 1 HAVING variant_count > 1
