WITH instants AS (SELECT symbol, trade_time, arg_max(price, n) AS mark FROM trades GROUP BY ALL),
questions AS (
    SELECT *, trade_time + to_seconds(horizon_seconds) AS due
    FROM trades, unnest([1, 10, 60]) horizons(horizon_seconds)
    QUALIFY due <= max(trade_time) OVER (PARTITION BY symbol)
)
SELECT
    symbol, date, horizon_seconds,
    count(*) AS trades,
    count(*) FILTER (gain > 0) AS winners,
    count(*) FILTER (gain < 0) AS losers,
    10000 * sum(gain) / sum(notional) AS markout_bps
FROM (
    SELECT a.*, (mark - price)::DOUBLE * if(is_buyer_maker, -quantity, quantity) AS gain
    FROM questions a ASOF JOIN instants i ON a.symbol = i.symbol AND a.due >= i.trade_time
)
GROUP BY symbol, date, horizon_seconds
