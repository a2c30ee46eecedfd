SELECT
    symbol, date,
    (row_number() OVER (day ORDER BY p * q DESC, agg_trade_id))::INT AS place,
    agg_trade_id, trade_time, price, quantity, is_buyer_maker, notional,
    notional / sum(notional) OVER day AS turnover_share
FROM trades
WINDOW day AS (PARTITION BY symbol, date)
QUALIFY place <= 10
