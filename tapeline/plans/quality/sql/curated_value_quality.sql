SELECT
    symbol,
    (trade_time AT TIME ZONE 'UTC')::DATE AS date,
    tick_size IS NOT NULL AS listed,
    count(*) AS row_count,
    count(*) FILTER (NOT good[1]) AS bad_price,
    count(*) FILTER (NOT good[2]) AS bad_quantity,
    count(*) FILTER (
        CASE WHEN good[1] AND tick_size > 0 THEN price::DECIMAL(18, 8) % tick_size <> 0 END
    ) AS off_tick,
    count(*) FILTER (ingestion_time < trade_time) AS ingested_early,
    count(*) FILTER (ingestion_time > trade_time + INTERVAL 24 HOURS) AS ingested_day_late
FROM (
    SELECT *, [
        regexp_full_match(text, '[0-9]{1,10}(\.[0-9]{1,8})?') AND regexp_matches(text, '[1-9]')
        FOR text IN [price, quantity]
    ] AS good
    FROM raw_trades
)
LEFT JOIN markets USING (symbol)
GROUP BY 1, 2, 3
