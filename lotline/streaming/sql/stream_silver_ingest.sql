SELECT update_id, {{utc_day received_at}} AS eventdate, listing_tech_id, listing_id, transaction_type, item_type,
       item_subtype, start_date, change_date, price, area, city, zipcode
FROM ({{cleaned listing_updates}})
