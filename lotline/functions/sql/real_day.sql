(CASE WHEN regexp_full_match($input, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND $input >= '0001'
      THEN try_cast($input AS DATE) END)
