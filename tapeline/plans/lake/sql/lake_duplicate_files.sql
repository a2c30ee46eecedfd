SELECT file_path, min(file_path) OVER (PARTITION BY symbol, content) AS original_path, row_count
FROM (
    SELECT
        file_path, symbol,
        count(*) AS row_count,
        list_sort(list(json_array(
            agg_trade_id, price, quantity, first_trade_id, last_trade_id, trade_time,
            is_buyer_maker, ingestion_time
        )::VARCHAR)) AS content
    FROM lake_trades
    GROUP BY file_path, symbol
)
QUALIFY file_path <> original_path
