SELECT
    g.symbol, g.minute_start, close,
    if(g.minute_start = m.minute_start, volume, 0) AS volume,
    if(g.minute_start = m.minute_start, trades, 0) AS trades,
    ((epoch(g.minute_start) - epoch(m.minute_start)) / 60)::INT AS idle_minutes
FROM (
    SELECT
        symbol,
        unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
            AS minute_start
    FROM minutes
    GROUP BY symbol, floor(epoch(minutes.minute_start) / 86400)
) g
ASOF JOIN minutes m ON g.symbol = m.symbol AND g.minute_start >= m.minute_start
