-- Every log line with its rating payload, which is null without a marker.
SELECT *,
    CASE WHEN contains(log_text, 'PRODUCT_RATING_PREFIX:')
        THEN regexp_replace(split_part(log_text, 'PRODUCT_RATING_PREFIX:', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    END AS payload
FROM app_logs
