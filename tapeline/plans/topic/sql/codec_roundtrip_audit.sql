SELECT
    symbol,
    count(*) AS row_count,
    count(*) - count(size) AS refused,
    count(size) AS identical,
    coalesce(sum(size), 0)::BIGINT AS frame_bytes
FROM (
    SELECT
        symbol,
        5 + strlen(symbol || price || quantity) + if(is_buyer_maker IS NULL, NULL, 1)
        + list_reduce([
            (len(bin(if(n < 0, -2 * n::HUGEINT - 1, 2 * n::HUGEINT))) + 6) // 7
            FOR n IN [
                strlen(symbol), agg_trade_id, strlen(price), strlen(quantity), first_trade_id,
                last_trade_id, trade_time, ingestion_time
            ]
        ], lambda a, b: a + b) AS size
    FROM lake_trades
)
GROUP BY symbol
