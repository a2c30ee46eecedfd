WITH ranges AS (
    SELECT DISTINCT ON (symbol, agg_trade_id) symbol, agg_trade_id, first_trade_id, last_trade_id
    FROM raw_trades
    ORDER BY ingestion_time, first_trade_id, last_trade_id
)
SELECT
    t.*,
    p.last_trade_id AS previous_last_id,
    CASE
        WHEN t.first_trade_id > t.last_trade_id THEN 'backwards'
        WHEN t.first_trade_id <= p.last_trade_id THEN 'overlap'
        WHEN t.first_trade_id > p.last_trade_id::HUGEINT + 1 THEN 'hole'
    END AS problem
FROM ranges t
LEFT JOIN ranges p ON p.symbol = t.symbol AND p.agg_trade_id = t.agg_trade_id::HUGEINT - 1
WHERE problem IS NOT NULL
