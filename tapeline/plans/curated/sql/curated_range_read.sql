SELECT *
FROM raw_trades
WHERE symbol = 'ORVAMUNT'
  AND trade_time >= TIMESTAMPTZ '2024-12-31 12:00:00+00'
  AND trade_time < TIMESTAMPTZ '2025-01-01 02:00:00+00'
