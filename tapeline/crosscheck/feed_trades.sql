-- The trade record of each valid feed message.
SELECT
    message_id, received_at,
    v[1] AS symbol,
    v[2]::BIGINT AS agg_trade_id,
    v[3] AS price,
    v[4] AS quantity,
    v[5]::BIGINT AS first_trade_id,
    v[6]::BIGINT AS last_trade_id,
    v[7]::BIGINT AS trade_time,
    v[8]::BOOLEAN AS is_buyer_maker,
    floor(epoch_us(received_at) / 1000)::BIGINT AS ingestion_time
FROM (
    SELECT message_id, received_at, list(text ORDER BY place) AS v
    FROM feed_fields
    GROUP BY ALL
    HAVING count_if(json_type = wanted) = 8
)
