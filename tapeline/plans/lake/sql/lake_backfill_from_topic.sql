SELECT t.symbol, w.* EXCLUDE (partition_no, offset_no, sent_at, symbol)
FROM topic_trades t
JOIN spellings s ON s.symbol = t.symbol
JOIN written_lake w ON w.partition_no = t.partition_no AND w.offset_no = t.offset_no
ANTI JOIN lake_trades l ON l.symbol = s.spelled AND l.agg_trade_id = t.agg_trade_id
QUALIFY row_number() OVER (
    PARTITION BY t.symbol, t.agg_trade_id ORDER BY t.ingestion_time, t.partition_no, t.offset_no
) = 1
