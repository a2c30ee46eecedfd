SELECT
    partition_no, hour_start,
    len(delays) AS row_count,
    delays[(row_count * 50 + 99) // 100] AS p50_ms,
    delays[(row_count * 95 + 99) // 100] AS p95_ms,
    delays[(row_count * 99 + 99) // 100] AS p99_ms,
    delays[-1] AS max_ms,
    len([delay FOR delay IN delays IF delay < 0]) AS negative_rows
FROM (
    SELECT
        partition_no,
        to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
        list_sort(list(floor(epoch_us(sent_at) / 1000)::BIGINT - ingestion_time)) AS delays
    FROM topic_trades
    WHERE ingestion_time BETWEEN -2208988800000 AND 10413791999999
    GROUP BY ALL
)
