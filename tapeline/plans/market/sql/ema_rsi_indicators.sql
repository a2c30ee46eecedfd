WITH RECURSIVE series AS (
    SELECT
        symbol, n, minute_start, close,
        close::DOUBLE AS ema_12, close::DOUBLE AS ema_26, 0::DOUBLE AS gain, 0::DOUBLE AS loss
    FROM minutes
    WHERE n = 1
    UNION ALL
    SELECT
        m.symbol, m.n, m.minute_start, m.close,
        ema_12 + (m.close - ema_12) * 2 / 13,
        ema_26 + (m.close - ema_26) * 2 / 27,
        (13 * gain + greatest(m.close - s.close, 0)) / 14,
        (13 * loss + greatest(s.close - m.close, 0)) / 14
    FROM series s JOIN minutes m ON m.symbol = s.symbol AND m.n = s.n + 1
)
SELECT symbol, minute_start, close, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM series
