WITH path AS (
    SELECT *, max(p) OVER so_far AS peak, max(price) OVER so_far AS peak_price
    FROM trades
    WINDOW so_far AS (PARTITION BY symbol ORDER BY n)
),
lows AS (SELECT DISTINCT ON (symbol, peak) * FROM path WHERE p < peak ORDER BY p, n)
SELECT
    symbol, peak_price,
    (SELECT min(trade_time) FROM path o WHERE o.symbol = t.symbol AND o.p = t.peak) AS peak_time,
    price AS trough_price,
    trade_time AS trough_time,
    (peak - p) / peak AS drawdown,
    (SELECT min(trade_time) FROM path o WHERE o.symbol = t.symbol AND o.n > t.n AND o.p >= t.peak)
        AS recovered_time
FROM lows t
WHERE NOT EXISTS (
    FROM lows o WHERE o.symbol = t.symbol AND [o.p * t.peak, o.n] < [t.p * o.peak, t.n]
)
