SELECT CASE WHEN trim(COLUMNS(*)::VARCHAR, ' ') <> '' THEN COLUMNS(*) END
FROM (SELECT * EXCLUDE (item_subtype, is_furnished, description_fr) FROM listings)
