SELECT
    symbol, interval_seconds,
    to_timestamp(floor(epoch(trade_time) / interval_seconds) * interval_seconds) AS open_time,
    arg_min(price, n) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, n) AS close,
    sum(quantity) AS volume,
    sum(notional) AS quote_volume,
    count(*) AS trades
FROM trades, unnest([60, 300, 3600, 86400]) intervals(interval_seconds)
GROUP BY ALL
