SELECT product_id, count(*) AS rating_count,
    count(*) FILTER (score < 1.5) AS stars_1,
    count(*) FILTER (score >= 1.5 AND score < 2.5) AS stars_2,
    count(*) FILTER (score >= 2.5 AND score < 3.5) AS stars_3,
    count(*) FILTER (score >= 3.5 AND score < 4.5) AS stars_4,
    count(*) FILTER (score >= 4.5) AS stars_5,
    median(score) AS median_score,
    avg((score > 3)::INT) AS like_share
FROM ratings
WHERE product_id IS NOT NULL AND score BETWEEN 1 AND 5
GROUP BY ALL
