SELECT user_id, pos, product_id, score FROM trigger_lists WHERE run = 'lists'
