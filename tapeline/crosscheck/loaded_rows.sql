-- The curated row that each lake row becomes. It is complete if no value had to be replaced.
SELECT
    symbol,
    coalesce(agg_trade_id, 0) AS agg_trade_id,
    coalesce(price, '') AS price,
    coalesce(quantity, '') AS quantity,
    coalesce(first_trade_id, 0) AS first_trade_id,
    coalesce(last_trade_id, 0) AS last_trade_id,
    coalesce(traded_at, epoch_ms(0)) AT TIME ZONE 'UTC' AS trade_time,
    coalesce(is_buyer_maker, false) AS is_buyer_maker,
    coalesce(ingested_at, epoch_ms(0)) AT TIME ZONE 'UTC' AS ingestion_time,
    coalesce(traded_at, epoch_ms(0))::DATE AS date,
    coalesce(hour(traded_at), 0)::INT AS hour,
    (year(date) * 100 + month(date))::INT AS trade_month,
    file_path,
    l.agg_trade_id || l.price || l.quantity || l.first_trade_id || l.last_trade_id || traded_at
        || l.is_buyer_maker || ingested_at IS NOT NULL AS complete
FROM lake_trades l
