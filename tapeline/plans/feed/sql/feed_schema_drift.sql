SELECT
    level, field, json_type,
    count(*) AS messages,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen,
    level = 'data' AND field IN ('s', 'a', 'p', 'q', 'f', 'l', 'T', 'm') AS mapped
FROM json_members JOIN feed_messages ON source = 'feed' AND id = message_id
GROUP BY level, field, json_type
