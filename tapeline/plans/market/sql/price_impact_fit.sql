SELECT
    symbol,
    count(*) AS minutes,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT
        symbol,
        ln(arg_max(p, n) / arg_min(p, n)) AS y,
        sum(if(is_buyer_maker, -q, q)) / sum(q) AS x
    FROM trades
    GROUP BY symbol, floor(epoch(trade_time) / 60)
)
GROUP BY symbol
HAVING count(*) >= 10 AND min(x) < max(x)
