SELECT
    symbol,
    date_trunc('minute', traded_at) AT TIME ZONE 'UTC' AS open_time,
    first(price ORDER BY traded_at, agg_trade_id, price) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY traded_at, agg_trade_id, price) AS close,
    sum(quantity) AS volume,
    count(*) AS trades
FROM (
    SELECT DISTINCT
        symbol, agg_trade_id, traded_at,
        TRY_CAST(price AS DECIMAL(18, 8)) AS price,
        TRY_CAST(quantity AS DECIMAL(18, 8)) AS quantity
    FROM lake_trades l
    WHERE regexp_full_match(l.price, '[0-9]{1,10}(\.[0-9]{1,8})?')
      AND regexp_full_match(l.quantity, '[0-9]{1,10}(\.[0-9]{1,8})?')
)
WHERE agg_trade_id IS NOT NULL AND traded_at IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY symbol, open_time
