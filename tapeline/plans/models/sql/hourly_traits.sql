SELECT
    symbol,
    date_trunc('hour', trade_time) AS hour_start,
    ln(count(*)) AS log_trades,
    ln(max(price)::DOUBLE / min(price)::DOUBLE) AS log_range,
    sum(if(is_buyer_maker, 0, quantity))::DOUBLE / sum(quantity)::DOUBLE AS buy_share
FROM trades SEMI JOIN markets USING (symbol)
GROUP BY ALL
