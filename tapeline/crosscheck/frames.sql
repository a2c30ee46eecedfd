-- The framed Avro value, in hex, of each trade in the feed and in the curated table.
SELECT
    source,
    symbol AS key,
    '0000000001' || array_to_string([
        array_to_string([
            printf('%02X', (f.zigzag >> (7 * i)) % 128 + if(f.zigzag >> (7 * i) > 127, 128, 0))
            FOR i IN range(10) IF i = 0 OR f.zigzag >> (7 * i) > 0
        ], '') || f.tail
        FOR f IN [
            {zigzag: if(g[1] < 0, -2 * g[1]::HUGEINT - 1, 2 * g[1]::HUGEINT), tail: g[2]}
            FOR g IN [
                (strlen(symbol), hex(symbol)), (agg_trade_id, ''), (strlen(price), hex(price)),
                (strlen(quantity), hex(quantity)), (first_trade_id, ''), (last_trade_id, ''),
                (trade_time, if(is_buyer_maker, '01', '00')), (ingestion_time, '')
            ]
        ]
    ], '') AS value_hex
FROM (
    SELECT 'feed' AS source, * FROM feed_trades
    UNION ALL BY NAME
    SELECT
        'curated' AS source,
        * REPLACE (epoch_ms(trade_time) AS trade_time, epoch_ms(ingestion_time) AS ingestion_time)
    FROM raw_trades
)
