SELECT 'json' AS source_format, * FROM listings UNION ALL SELECT 'orc', * FROM listings
