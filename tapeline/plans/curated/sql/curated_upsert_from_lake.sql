SELECT
    * EXCLUDE (incoming),
    CASE
        WHEN NOT incoming THEN 'kept'
        WHEN bool_and(incoming) OVER trade THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (
    SELECT *, false AS incoming FROM raw_trades
    UNION ALL
    SELECT * EXCLUDE (trade_month, file_path, complete), true FROM loaded_rows WHERE complete
)
WINDOW trade AS (PARTITION BY symbol, agg_trade_id)
QUALIFY row_number() OVER (
    trade ORDER BY ingestion_time DESC, incoming, price, quantity, first_trade_id, last_trade_id,
        trade_time, is_buyer_maker, date, hour
) = 1
