md5(concat_ws('^', listing_id, CASE WHEN trim(start_date, ' ') <> '' THEN start_date END,
              CASE WHEN trim(change_date, ' ') <> '' THEN change_date END, price))
