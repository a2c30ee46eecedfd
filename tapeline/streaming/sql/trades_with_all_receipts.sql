SELECT
    symbol, agg_trade_id, price, quantity, first_trade_id, last_trade_id, trade_time,
    is_buyer_maker,
    list(ingestion_time) AS ingestion_times
FROM topic_trades
GROUP BY ALL
