SELECT
    file_path, path_symbol, path_date, path_hour,
    count(*) AS row_count,
    count(*) FILTER (traded_at IS NULL) AS undated_rows,
    count(traded_at) FILTER (
        strftime(traded_at, '%Y-%m-%d') IS DISTINCT FROM path_date
        OR hour(traded_at)::VARCHAR IS DISTINCT FROM path_hour
    ) AS misplaced_rows
FROM (
    SELECT
        *,
        nullif(symbol, '') AS path_symbol,
        nullif(regexp_extract(file_path, 'date=([^/]+)', 1), '') AS path_date,
        nullif(regexp_extract(file_path, 'hour=([^/]+)', 1), '') AS path_hour
    FROM lake_trades
)
GROUP BY file_path, path_symbol, path_date, path_hour
