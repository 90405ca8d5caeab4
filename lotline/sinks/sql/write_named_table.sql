SELECT listing_id, change_date, price, city, zipcode, DATE '2025-08-26' AS eventdate FROM listings
