WITH instants AS (SELECT symbol, trade_time, arg_max(price, n) AS price FROM trades GROUP BY ALL),
listed AS (
    SELECT t.*, m.quote_asset, d.symbol IS NULL AS inverted, coalesce(d.symbol, o.symbol) AS source
    FROM trades t
    JOIN markets m ON m.symbol = t.symbol
    LEFT JOIN markets d ON d.base_asset = m.quote_asset AND d.quote_asset = 'MUNT'
    LEFT JOIN markets o ON o.base_asset = 'MUNT' AND o.quote_asset = m.quote_asset
)
SELECT
    symbol, date,
    count(*) AS trades,
    count(*) - count(rate) AS unvalued,
    sum(notional * rate) AS turnover
FROM (
    SELECT t.*, if(quote_asset = 'MUNT', 1, pow(i.price, if(inverted, -1, 1))) AS rate
    FROM listed t ASOF LEFT JOIN instants i ON i.symbol = t.source AND t.trade_time >= i.trade_time
)
GROUP BY ALL
