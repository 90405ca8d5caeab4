SELECT *, coalesce(lost_count = 0, false) AS success
FROM (VALUES
    ('listing_id', 'bigint', true, true, 0),
    ('start_date', 'date', true, false, (SELECT count(start_date) - count({{real_day start_date}}) FROM listings)),
    ('change_date', 'date', true, false, (SELECT count(change_date) - count({{real_day change_date}}) FROM listings)),
    ('price', 'decimal(14,2)', true, false, 0),
    ('area', 'decimal(10,2)', true, false, (SELECT count(area) - count({{plain_area area}}) FROM listings)),
    ('floor', 'int', true, false, (SELECT count(floor) - count(try_cast(floor AS INT)) FROM listings)),
    ('room_count', 'int', true, true, 0),
    ('city', 'string', true, true, 0),
    ('energy_class', 'string', false, false, NULL)
) AS findings(column_name, expected_type, present, type_matches, lost_count)
