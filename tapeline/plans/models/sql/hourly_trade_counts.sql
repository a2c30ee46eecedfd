SELECT
    symbol,
    floor(epoch(trade_time) / 3600)::BIGINT AS epoch_hour,
    count(DISTINCT agg_trade_id) AS trades
FROM raw_trades
GROUP BY ALL
