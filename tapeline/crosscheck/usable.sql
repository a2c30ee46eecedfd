-- Curated rows whose price and quantity are plain positive numbers.
SELECT
    * REPLACE (price::DECIMAL(18, 8) AS price, quantity::DECIMAL(18, 8) AS quantity),
    raw_trades.price AS price_text,
    raw_trades.quantity AS quantity_text
FROM raw_trades
WHERE regexp_full_match(price, '[0-9]{1,10}(\.[0-9]{1,8})?')
  AND regexp_matches(price, '[1-9]')
  AND regexp_full_match(quantity, '[0-9]{1,10}(\.[0-9]{1,8})?')
  AND regexp_matches(quantity, '[1-9]')
