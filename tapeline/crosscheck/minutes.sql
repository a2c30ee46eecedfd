-- A candle for each traded minute. n is its place among the symbol's candles.
SELECT
    symbol,
    to_timestamp(floor(epoch(trade_time) / 60) * 60) AS minute_start,
    arg_min(price, n) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, n) AS close,
    arg_max(p, n) AS close_units,
    sum(quantity) AS volume,
    count(*) AS trades,
    row_number() OVER (PARTITION BY symbol ORDER BY min(n)) AS n
FROM trades
GROUP BY symbol, minute_start
