SELECT listing_id, city, price, zipcode AS postal_code, zipcode[:2] AS department, price / room_count AS price_per_room
FROM listings WHERE price > 0 AND room_count > 0
