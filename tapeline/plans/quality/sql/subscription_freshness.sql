SELECT
    config_id, stream_symbol,
    max(ingestion_time) AS last_ingested,
    (max(newest) - epoch_us(last_ingested)) // 1000 AS silent_ms,
    max(pause) // 1000 AS longest_pause_ms,
    CASE WHEN silent_ms > 3600000 THEN 'stale' WHEN silent_ms >= 0 THEN 'live' ELSE 'never' END
        AS status
FROM (SELECT config_id, lower(unnest(symbols)) AS stream_symbol FROM producer_configs)
LEFT JOIN (
    SELECT
        *,
        max(epoch_us(ingestion_time)) OVER () AS newest,
        epoch_us(ingestion_time) - lag(epoch_us(ingestion_time))
            OVER (PARTITION BY stream_symbol ORDER BY ingestion_time) AS pause
    FROM (SELECT DISTINCT lower(symbol) AS stream_symbol, ingestion_time FROM raw_trades)
) USING (stream_symbol)
WHERE stream_symbol IS NOT NULL
GROUP BY config_id, stream_symbol
