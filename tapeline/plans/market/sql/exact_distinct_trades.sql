SELECT
    ['symbol_date', 'symbol', 'date', 'all'][grouping(symbol, day) + 1] AS level,
    symbol,
    day AS date,
    count(*) AS row_count,
    count(DISTINCT (symbol, agg_trade_id)) AS trades
FROM (SELECT symbol, agg_trade_id, (trade_time AT TIME ZONE 'UTC')::DATE AS day FROM raw_trades)
GROUP BY CUBE (symbol, day)
