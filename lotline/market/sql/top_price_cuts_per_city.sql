WITH spans AS (
    SELECT city, listing_id, first(price ORDER BY day, price) AS first_price,
           first(price ORDER BY day DESC, price) AS last_price, (first_price - last_price) / first_price AS cut_share,
           (max(day) - min(day))::INT AS days_between
    FROM (SELECT *, {{real_day change_date}} AS day FROM listings)
    WHERE listing_id > 0 AND price > 1 AND price < 9999999999 AND city IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY cut_share DESC, listing_id)::INT AS cut_rank,
       * EXCLUDE (city)
FROM spans WHERE last_price < first_price QUALIFY cut_rank <= 10
