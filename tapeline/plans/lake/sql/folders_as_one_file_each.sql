SELECT
    regexp_extract(file_path, '^(.*)/', 1) AS folder,
    count(DISTINCT file_path) AS files_before,
    count(*) AS row_count,
    count(DISTINCT agg_trade_id) AS trade_ids,
    min(trade_time) AS min_trade_time,
    max(trade_time) AS max_trade_time,
    1::BIGINT AS files_after
FROM lake_rows
GROUP BY folder
