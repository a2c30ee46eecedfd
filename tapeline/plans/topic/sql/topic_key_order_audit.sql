SELECT
    symbol,
    count(*) AS records,
    count(*) FILTER (key IS DISTINCT FROM encode(symbol)) AS wrong_keys,
    count(DISTINCT partition_no) AS partitions,
    count(*) FILTER (agg_trade_id < id_before) AS id_regressions,
    count(*) FILTER (agg_trade_id = id_before) AS id_repeats
FROM (
    SELECT
        *,
        lag(agg_trade_id) OVER (PARTITION BY symbol, partition_no ORDER BY offset_no) AS id_before
    FROM topic_trades
)
GROUP BY symbol
