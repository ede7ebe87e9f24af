WITH checks AS (
    SELECT
        count(*) FILTER (user_id IS NULL) AS null_user,
        count(*) FILTER (product_id IS NULL) AS null_product,
        count(*) FILTER (finite_score IS NULL) AS missing_score,
        count(*) FILTER (finite_score NOT BETWEEN 1 AND 5) AS off_scale_score,
        count(*) FILTER (rated_at IS NULL) AS null_time,
        count(rated_at) - count(valid_time) AS bad_time,
        count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products)) AS unknown_product,
        count(*) - count(DISTINCT (user_id, product_id, score, rated_at)) AS repeated_row,
        count(*) FILTER (has_ids) - count(DISTINCT (user_id, product_id)) FILTER (has_ids) AS repeated_pair,
        count(*) AS total_rows
    FROM (SELECT *, user_id IS NOT NULL AND product_id IS NOT NULL AS has_ids FROM checked_ratings)
)
SELECT check_name, failed_rows, total_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failed_rows)
