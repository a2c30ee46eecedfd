SELECT
    symbol, bar_no,
    min(trade_time) AS start_time,
    max(trade_time) AS end_time,
    arg_min(price, n) AS open,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, n) AS close,
    sum(quantity) AS volume,
    count(*) AS trades
FROM (
    SELECT *, (200 * (sum(q) OVER (own ORDER BY n) - q) // sum(q) OVER own)::INT AS bar_no
    FROM trades
    WINDOW own AS (PARTITION BY symbol)
)
GROUP BY ALL
