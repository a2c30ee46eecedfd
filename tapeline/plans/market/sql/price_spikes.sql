SELECT symbol, agg_trade_id, trade_time, price, median_price, price::DOUBLE / median_price AS ratio
FROM (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY symbol ORDER BY n ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING
    ))[6] AS median_price
    FROM trades
)
WHERE n > 11 AND abs(price - median_price)::DECIMAL(28, 8) * 20 > median_price
