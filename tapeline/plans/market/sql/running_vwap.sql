SELECT
    symbol, agg_trade_id, trade_time, price,
    sum(quantity) OVER day AS day_volume,
    sum(notional) OVER day / day_volume AS vwap
FROM trades
WINDOW day AS (PARTITION BY symbol, date ORDER BY n)
