SELECT
    message_id, m.symbol, m.agg_trade_id, count(sent_at) AS matches, min(sent_at) AS first_sent_at
FROM feed_trades m
LEFT JOIN topic_trades r
    ON r.symbol = m.symbol AND r.agg_trade_id = m.agg_trade_id
    AND sent_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTES
GROUP BY ALL
