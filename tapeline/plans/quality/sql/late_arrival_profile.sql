SELECT
    symbol, allowed_seconds,
    count(*) AS row_count,
    count(*) FILTER (lateness > allowed_seconds * 1000) AS late_rows,
    max(lateness) AS max_lateness_ms
FROM (
    SELECT symbol, greatest(0, max(epoch_ms(trade_time)) OVER (
        ORDER BY epoch_us(ingestion_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_ms(trade_time)) AS lateness
    FROM raw_trades
), unnest([1, 30, 300, 3600]) allowances(allowed_seconds)
GROUP BY symbol, allowed_seconds
