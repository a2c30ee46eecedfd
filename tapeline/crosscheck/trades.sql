-- Each usable trade once. n is its place in the symbol's trade order; p and q are whole units.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_time, agg_trade_id) AS n
FROM (
    SELECT
        symbol, agg_trade_id, price, quantity, trade_time, is_buyer_maker,
        (trade_time AT TIME ZONE 'UTC')::DATE AS date,
        (price::DECIMAL(28, 8) * 100000000)::HUGEINT AS p,
        (quantity::DECIMAL(28, 8) * 100000000)::HUGEINT AS q,
        price::DOUBLE * quantity::DOUBLE AS notional
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY symbol, agg_trade_id
        ORDER BY ingestion_time, price_text, quantity_text, first_trade_id, last_trade_id,
            trade_time, is_buyer_maker
    ) = 1
)
