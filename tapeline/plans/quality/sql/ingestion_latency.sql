SELECT
    symbol, hour_start,
    len(latencies) AS row_count,
    latencies[(row_count * 50 + 99) // 100] AS p50_ms,
    latencies[(row_count * 95 + 99) // 100] AS p95_ms,
    latencies[(row_count * 99 + 99) // 100] AS p99_ms,
    latencies[-1] AS max_ms,
    len([latency FOR latency IN latencies IF latency < 0]) AS negative_rows
FROM (
    SELECT
        symbol,
        to_timestamp(floor(epoch(ingestion_time) / 3600) * 3600) AS hour_start,
        list_sort(list(epoch_ms(ingestion_time) - epoch_ms(trade_time))) AS latencies
    FROM raw_trades
    GROUP BY ALL
)
