-- The stored ratings with their score if finite, and their time and UTC month if valid.
SELECT *,
    if(isfinite(score), score, NULL) AS finite_score,
    if(rated_at BETWEEN 0 AND 9999999999, rated_at, NULL) AS valid_time,
    strftime(make_timestamp(valid_time * 1000000), '%Y%m')::INT AS yearmonth
FROM ratings
