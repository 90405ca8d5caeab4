(CASE WHEN regexp_matches($input, '(?s)^(ITEM_TYPE|TRANSACTION_TYPE)\..') THEN string_split($input, '.')[-1]
      ELSE $input END)
