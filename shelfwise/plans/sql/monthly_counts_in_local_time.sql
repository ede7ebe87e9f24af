SELECT strftime(timezone('Asia/Shanghai', to_timestamp(valid_time)), '%Y%m')::INT AS yearmonth, product_id,
    count(*) AS rating_count
FROM checked_ratings
WHERE product_id IS NOT NULL AND valid_time IS NOT NULL
GROUP BY 1, 2
