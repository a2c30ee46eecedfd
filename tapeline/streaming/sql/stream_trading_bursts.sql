SELECT
    symbol,
    min(trade_time) AS start_time,
    max(trade_time) AS end_time,
    count(*) AS row_count,
    count(*) FILTER (NOT is_buyer_maker) AS taker_buys,
    min(agg_trade_id) AS min_id,
    max(agg_trade_id) AS max_id
FROM (
    SELECT
        *,
        count(*) FILTER (pause > 30000000) OVER (PARTITION BY symbol ORDER BY trade_time) AS burst
    FROM (
        SELECT *, epoch_us(trade_time)
            - lag(epoch_us(trade_time)) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause
        FROM raw_trades
    )
)
GROUP BY symbol, burst
