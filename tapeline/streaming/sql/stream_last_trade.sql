SELECT DISTINCT ON (symbol)
    symbol, agg_trade_id, price, quantity, trade_time, is_buyer_maker,
    count(*) OVER (PARTITION BY symbol) AS records
FROM topic_trades
ORDER BY agg_trade_id DESC, ingestion_time DESC, partition_no DESC, offset_no DESC
