SELECT 'count' AS statistic, product_id, 0 AS yearmonth, rating_count, NULL::DOUBLE AS avg_score FROM product_totals
UNION ALL SELECT 'monthly_count', product_id, yearmonth, rating_count, NULL FROM month_counts
UNION ALL SELECT 'average', product_id, 0, NULL, avg_score FROM product_totals
