WITH RECURSIVE events AS (
    SELECT symbol, 0::BIGINT AS event_no, n, p, 0 AS direction, n AS trades FROM trades WHERE n = 1
    UNION ALL
    SELECT
        e.symbol, event_no + 1, min(t.n), arg_min(t.p, t.n),
        sign(arg_min(t.p, t.n) - e.p), min(t.n) - e.n
    FROM events e JOIN trades t ON t.symbol = e.symbol
    WHERE t.n > e.n AND 100 * abs(t.p - e.p) >= e.p
    GROUP BY e.symbol, event_no, e.n, e.p
)
SELECT symbol, event_no, agg_trade_id, trade_time, price, direction, e.trades
FROM events e JOIN trades USING (symbol, n)
