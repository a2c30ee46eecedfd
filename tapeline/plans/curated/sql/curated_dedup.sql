SELECT
    *,
    count(*) OVER trade AS copies,
    count(DISTINCT (price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker))
        OVER trade AS versions
FROM raw_trades
WINDOW trade AS (PARTITION BY symbol, agg_trade_id)
QUALIFY row_number() OVER (
    trade ORDER BY ingestion_time, price, quantity, first_trade_id, last_trade_id, trade_time,
        is_buyer_maker, date, hour
) = 1
