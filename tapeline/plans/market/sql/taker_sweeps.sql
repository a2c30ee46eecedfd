SELECT
    symbol,
    min(agg_trade_id) AS first_id,
    max(agg_trade_id) AS last_id,
    trade_time,
    if(is_buyer_maker, 'sell', 'buy') AS side,
    count(DISTINCT price) AS levels,
    sum(quantity) AS volume,
    sum(notional) / sum(quantity) AS average_price,
    (arg_max(price, n) - arg_min(price, n))::DECIMAL(18, 8) AS price_move
FROM (
    SELECT *, agg_trade_id::HUGEINT - row_number()
        OVER (PARTITION BY symbol, trade_time, is_buyer_maker ORDER BY agg_trade_id) AS run
    FROM trades
)
GROUP BY symbol, trade_time, is_buyer_maker, run
HAVING levels > 1
