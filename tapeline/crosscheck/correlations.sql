-- Correlations of hourly returns for the pairs of symbols that share 24 hours.
WITH hours AS (SELECT DISTINCT floor(epoch(trade_time) / 3600) AS hour FROM trades),
closes AS (
    SELECT symbol, floor(epoch(trade_time) / 3600) AS hour, arg_max(p, n) AS close
    FROM trades
    GROUP BY ALL
),
returns AS (
    SELECT
        symbol, h.hour,
        ln(arg_max(close, c.hour) FILTER (c.hour <= h.hour)
            / arg_max(close, c.hour) FILTER (c.hour < h.hour)) AS r
    FROM hours h, closes c
    GROUP BY symbol, h.hour
    HAVING min(c.hour) < h.hour AND max(c.hour) >= h.hour
)
SELECT
    a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 24
