SELECT * FROM listing_exports
