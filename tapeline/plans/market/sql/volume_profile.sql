SELECT
    symbol, date, bin,
    min(price) AS low,
    max(price) AS high,
    sum(quantity) AS volume,
    sum(q) / sum(sum(q)) OVER (PARTITION BY symbol, date) AS volume_share,
    row_number() OVER (PARTITION BY symbol, date ORDER BY sum(q) DESC, bin) = 1 AS is_peak
FROM (
    SELECT
        *,
        least(20 * (p - min(p) OVER day) // greatest(max(p) OVER day - min(p) OVER day, 1), 19)::INT
            AS bin
    FROM trades
    WINDOW day AS (PARTITION BY symbol, date)
)
GROUP BY symbol, date, bin
