CAST(make_timestamp(epoch_us($input)) AS DATE)
