SELECT
    symbol,
    minute_start + INTERVAL 1 MINUTE AS as_of,
    first(open) OVER day AS open,
    close AS last_price,
    max(high) OVER day AS high,
    min(low) OVER day AS low,
    sum(volume) OVER day AS volume,
    (sum(trades) OVER day)::BIGINT AS trades
FROM minutes
WINDOW day AS (PARTITION BY symbol ORDER BY epoch(minute_start) RANGE 86399 PRECEDING)
