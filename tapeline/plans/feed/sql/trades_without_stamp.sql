SELECT * EXCLUDE (received_at, ingestion_time) FROM feed_trades
