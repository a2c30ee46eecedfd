SELECT
    symbol,
    to_timestamp((floor(epoch(trade_time) / 60) - minutes_back) * 60) AS window_start,
    min(price) AS low,
    max(price) AS high,
    min(trade_time) AS first_time,
    max(trade_time) AS last_time
FROM usable, range(5) shifts(minutes_back)
GROUP BY symbol, window_start
HAVING high::DECIMAL(28, 8) * 100 >= low::DECIMAL(28, 8) * 101
