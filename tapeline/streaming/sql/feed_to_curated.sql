SELECT
    spelled AS symbol, agg_trade_id, price, quantity, first_trade_id, last_trade_id,
    moment AT TIME ZONE 'UTC' AS trade_time,
    is_buyer_maker,
    epoch_ms(ingestion_time) AT TIME ZONE 'UTC' AS ingestion_time,
    moment::DATE AS date,
    hour(moment)::INT AS hour,
    (year(moment) * 100 + month(moment))::INT AS trade_month
FROM (
    SELECT
        *,
        epoch_ms(if(trade_time BETWEEN -2208988800000 AND 10413791999999, trade_time, 0)) AS moment
    FROM feed_trades JOIN spellings USING (symbol)
)
