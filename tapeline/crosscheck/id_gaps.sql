-- The ranges of ids that each symbol lacks in the curated table.
SELECT
    symbol,
    (id_before + 1)::BIGINT AS gap_start,
    (id - 1)::BIGINT AS gap_end,
    TRY_CAST(id - id_before - 1 AS BIGINT) AS missing,
    time_before, time_after
FROM (
    SELECT
        symbol,
        agg_trade_id::HUGEINT AS id,
        lag(agg_trade_id::HUGEINT) OVER ids AS id_before,
        min(trade_time) AS time_after,
        lag(min(trade_time)) OVER ids AS time_before
    FROM raw_trades
    GROUP BY symbol, agg_trade_id
    WINDOW ids AS (PARTITION BY symbol ORDER BY agg_trade_id)
)
WHERE id - id_before > 1
