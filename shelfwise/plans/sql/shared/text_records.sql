-- The records of all text inputs: their trimmed fields, and each field read as an integer and as a number.
WITH records (source_table, source_pos, entry_pos, raw_text, checked_text, separator) AS (
    SELECT 'product_lines', line_no, NULL, line_text, line_text, '^' FROM product_lines
    UNION ALL SELECT 'rating_lines', line_no, NULL, line_text, line_text, ',' FROM rating_lines
    UNION ALL SELECT 'rating_messages', msg_offset, NULL, msg_value, msg_value, '|' FROM rating_messages
    UNION ALL SELECT 'app_logs', log_offset, NULL, log_text, payload, '|' FROM log_payloads WHERE payload IS NOT NULL
    UNION ALL SELECT 'recent_lists', try_cast(list_key[8:] AS BIGINT), place - 1, entry, entry, ':'
    FROM recent_lists, unnest(entries[1:21]) WITH ORDINALITY AS listed (entry, place)
    WHERE regexp_full_match(list_key, 'userId:(0|-?[1-9][0-9]*)')
)
SELECT *,
    [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR field IN string_split(checked_text, separator)] AS fields,
    [if(regexp_full_match(field, '[+-]?[0-9]+'), try_cast(field AS BIGINT), NULL) FOR field IN fields] AS integers,
    [
        if(
            regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(field AS DOUBLE)),
            try_cast(field AS DOUBLE),
            NULL
        )
        FOR field IN fields
    ] AS numbers
FROM records
WHERE source_pos IS NOT NULL
