SELECT make_timestamp(epoch_us(received_at))::DATE AS event_date, count(*) AS event_count,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)) AS new_user_events,
    count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_factors)) AS no_user_vector_events,
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM product_factors)) AS no_product_vector_events,
    count(*) FILTER (product_id NOT IN (SELECT product_id FROM sims)) AS no_neighbour_events
FROM rating_events
GROUP BY 1
