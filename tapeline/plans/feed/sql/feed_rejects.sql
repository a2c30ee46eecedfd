SELECT
    message_id,
    CASE
        WHEN message_id NOT IN (SELECT id FROM json_texts WHERE source = 'feed') THEN 'not_json'
        WHEN has_data IS NULL THEN 'no_data'
        WHEN missing IS NOT NULL THEN 'missing_field'
        ELSE 'wrong_type'
    END AS reason,
    if(has_data, coalesce(missing, mistyped), NULL) AS field,
    value
FROM feed_messages
JOIN (
    SELECT
        message_id,
        arg_min(field, place) FILTER (json_type IS NULL) AS missing,
        arg_min(field, place) FILTER (json_type <> wanted) AS mistyped
    FROM feed_fields
    GROUP BY message_id
) USING (message_id)
LEFT JOIN (
    SELECT id AS message_id, true AS has_data FROM json_members
    WHERE (source, level, field, json_type) = ('feed', 'envelope', 'data', 'object')
) USING (message_id)
WHERE coalesce(missing, mistyped) IS NOT NULL
