SELECT * EXCLUDE (record_id, record_no, f) FROM ({{typed_csv_records}})
