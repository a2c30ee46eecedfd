SELECT *, (rank() OVER (PARTITION BY date ORDER BY change_ratio DESC))::INT AS mover_rank
FROM (
    SELECT
        symbol, date,
        arg_min(price, n) AS open,
        arg_max(price, n) AS close,
        count(*) AS trades,
        sum(quantity) AS volume,
        sum(notional) / sum(quantity) AS vwap,
        sum(price::DOUBLE * held) / sum(held) AS twap,
        ((arg_max(p, n) * 2000000 + arg_min(p, n)) // (2 * arg_min(p, n)))::DECIMAL(31, 0)
            * 0.000001 AS change_ratio
    FROM (
        SELECT *, lead(epoch_us(trade_time), 1, epoch_us(date + 1))
            OVER (PARTITION BY symbol, date ORDER BY n) - epoch_us(trade_time) AS held
        FROM trades
    )
    GROUP BY symbol, date
)
