SELECT
    symbol, date,
    count(*) AS returns,
    sqrt(sum(r * r)) AS volatility,
    sqrt(sum(if(r < 0, r * r, 0))) AS downside_volatility,
    max(abs(r)) AS largest_move
FROM (
    SELECT
        symbol, date,
        ln(arg_max(p, n) / lag(arg_max(p, n)) OVER (PARTITION BY symbol, date ORDER BY min(n))) AS r
    FROM trades
    GROUP BY symbol, date, floor(epoch(trade_time) / 300)
)
WHERE r IS NOT NULL
GROUP BY ALL
