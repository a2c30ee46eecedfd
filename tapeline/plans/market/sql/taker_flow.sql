SELECT
    *,
    (buy_volume - sell_volume)::DOUBLE / (buy_volume + sell_volume) AS imbalance,
    sum(buy_volume - sell_volume) OVER (PARTITION BY symbol ORDER BY period_start)
        AS cumulative_delta
FROM (
    SELECT
        symbol,
        to_timestamp(floor(epoch(trade_time) / 300) * 300) AS period_start,
        sum(if(is_buyer_maker, 0, quantity)) AS buy_volume,
        sum(if(is_buyer_maker, quantity, 0)) AS sell_volume,
        count(*) FILTER (NOT is_buyer_maker) AS buys,
        count(*) FILTER (is_buyer_maker) AS sells
    FROM trades
    GROUP BY symbol, period_start
)
