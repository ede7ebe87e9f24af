SELECT *,
    row_number() OVER (ORDER BY yearmonth DESC, rating_count DESC, product_id) AS pos,
    row_number() OVER (PARTITION BY yearmonth ORDER BY rating_count DESC, product_id) AS month_pos
FROM month_counts
