FROM (SELECT COLUMNS(*)::VARCHAR FROM listings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
