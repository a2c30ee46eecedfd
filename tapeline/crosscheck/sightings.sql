-- The trades of all four stages, with symbols in folder spelling and times in milliseconds.
SELECT
    1 AS place, 'feed' AS stage, spelled AS symbol, agg_trade_id,
    price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker
FROM feed_trades JOIN spellings USING (symbol)
UNION ALL
SELECT
    2, 'topic', spelled, agg_trade_id,
    price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker
FROM topic_trades JOIN spellings USING (symbol)
UNION ALL
SELECT
    3, 'lake', symbol, agg_trade_id,
    price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker
FROM lake_trades
WHERE agg_trade_id IS NOT NULL
UNION ALL
SELECT
    4, 'curated', symbol, agg_trade_id,
    price, quantity, first_trade_id, last_trade_id, epoch_ms(trade_time), is_buyer_maker
FROM raw_trades
