WITH RECURSIVE reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM trades
    UNION
    SELECT symbol, if(member = symbol_a, symbol_b, symbol_a)
    FROM reachable JOIN correlations ON member IN (symbol_a, symbol_b) AND correlation >= 0.5
)
SELECT symbol, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY symbol
