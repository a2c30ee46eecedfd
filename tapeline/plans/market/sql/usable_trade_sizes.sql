SELECT symbol, strftime(trade_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS day, quantity FROM usable
