-- Lake rows with the symbol of their path, and their clocks as timestamps where plausible.
SELECT
    *,
    regexp_extract(file_path, 'symbol=([^/]+)', 1) AS symbol,
    epoch_ms(if(trade_time BETWEEN -2208988800000 AND 10413791999999, trade_time, NULL))
        AS traded_at,
    epoch_ms(if(ingestion_time BETWEEN -2208988800000 AND 10413791999999, ingestion_time, NULL))
        AS ingested_at
FROM lake_rows
