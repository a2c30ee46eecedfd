SELECT
    symbol, minute_start, close, average,
    average + width AS upper_band,
    average - width AS lower_band,
    CASE
        -- In whole numbers. If the left side overflows 128 bits, it is the greater.
        WHEN try(abs(lead)::UHUGEINT * abs(lead)::UHUGEINT) <= 16::UHUGEINT * squares THEN 'inside'
        WHEN lead > 0 THEN 'above'
        ELSE 'below'
    END AS position
FROM (
    SELECT
        *,
        list_sum([close_units - c FOR c IN closes]) AS lead,
        list_sum([(close_units - c) * (close_units - c) FOR c IN closes])::UHUGEINT AS squares
    FROM (
        SELECT
            *,
            avg(close) OVER recent AS average,
            2 * stddev_pop(close) OVER recent AS width,
            list(close_units) OVER recent AS closes
        FROM minutes
        WINDOW recent AS (PARTITION BY symbol ORDER BY n ROWS 19 PRECEDING)
    )
    WHERE n >= 20
)
