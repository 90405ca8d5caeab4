regexp_full_match($input, ' *-?[0-9]+(\.[0-9]+)? *')
