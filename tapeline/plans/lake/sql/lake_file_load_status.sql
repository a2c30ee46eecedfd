SELECT
    file_path, l.symbol,
    count(*) AS row_count,
    count(c.symbol) AS found_rows,
    CASE found_rows WHEN row_count THEN 'loaded' WHEN 0 THEN 'pending' ELSE 'partial' END AS status,
    max(ingestion_time) AS newest_ingestion
FROM lake_trades l
LEFT JOIN (SELECT DISTINCT symbol, agg_trade_id FROM raw_trades) c
    ON c.symbol = l.symbol AND c.agg_trade_id = coalesce(l.agg_trade_id, 0)
GROUP BY file_path, l.symbol
