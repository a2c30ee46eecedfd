SELECT
    config_id,
    time_bucket(INTERVAL 30 SECONDS, m.received_at) AS window_start,
    count(symbol) AS accepted,
    count(*) - count(symbol) AS rejected,
    coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM feed_messages m LEFT JOIN feed_trades USING (message_id)
GROUP BY ALL
