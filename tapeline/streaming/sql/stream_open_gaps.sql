SELECT
    symbol,
    (id_before + 1)::BIGINT AS gap_start,
    (id - 1)::BIGINT AS gap_end,
    TRY_CAST(id - id_before - 1 AS BIGINT) AS missing
FROM (
    SELECT
        symbol,
        agg_trade_id::HUGEINT AS id,
        lag(id) OVER (PARTITION BY symbol ORDER BY id) AS id_before
    FROM topic_trades
)
WHERE id - id_before > 1
