-- The lake row that each topic record becomes, with the record's position.
SELECT
    r.partition_no, r.offset_no, r.sent_at,
    nullif(nullif(symbol, ''), '__HIVE_DEFAULT_PARTITION__') AS symbol,
    agg_trade_id, price, quantity, first_trade_id, last_trade_id, trade_time, is_buyer_maker,
    ingestion_time,
    moment::DATE AS date,
    hour(moment)::INT AS hour
FROM topic_records r
LEFT JOIN (
    SELECT *, epoch_ms(if(trade_time BETWEEN -2208988800000 AND 10413791999999, trade_time, NULL))
        AS moment
    FROM topic_trades
) USING (partition_no, offset_no)
