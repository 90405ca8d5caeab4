(CASE WHEN regexp_full_match(f[$input], '[+-]?[0-9]+') THEN f[$input] END)
