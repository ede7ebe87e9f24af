WITH thresholds AS (SELECT unnest([50, 60, 70, 80, 90]) AS threshold_pct),
lists AS (SELECT threshold_pct, product_id, count(*) AS n FROM cosines, thresholds WHERE score > threshold_pct / 100 GROUP BY ALL)
SELECT threshold_pct, coalesce(sum(n), 0)::BIGINT AS pair_count, count(n) AS covered_products,
    count(*) FILTER (n >= 20) AS full_products, coalesce(max(n), 0) AS longest_list
FROM thresholds LEFT JOIN lists USING (threshold_pct)
GROUP BY ALL
