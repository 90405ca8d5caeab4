(CASE WHEN {{is_plain_decimal $input}} THEN try_cast(trim($input, ' ') AS DECIMAL(10,2)) END)
