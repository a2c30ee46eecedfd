WITH legs AS (
    SELECT base_asset AS asset, trade_time, arg_max(p, agg_trade_id) AS p
    FROM trades JOIN markets USING (symbol)
    WHERE quote_asset = 'MUNT'
    GROUP BY ALL
)
SELECT
    t.symbol, t.agg_trade_id, t.trade_time, t.price,
    b.p / q.p AS implied_price,
    t.price / implied_price AS ratio,
    (epoch_us(t.trade_time) - epoch_us(least(b.trade_time, q.trade_time))) // 1000 AS leg_age_ms
FROM (FROM trades JOIN markets USING (symbol) WHERE 'MUNT' NOT IN (base_asset, quote_asset)) t
ASOF JOIN legs b ON b.asset = t.base_asset AND t.trade_time >= b.trade_time
ASOF JOIN legs q ON q.asset = t.quote_asset AND t.trade_time >= q.trade_time
