WITH RECURSIVE prices AS (
    SELECT date, symbol, base_asset, quote_asset, sum(notional) / sum(quantity) AS price
    FROM trades JOIN markets USING (symbol)
    GROUP BY ALL
),
links AS (
    SELECT date, symbol, base_asset AS asset, quote_asset AS next, price AS factor FROM prices
    UNION ALL
    SELECT date, symbol, quote_asset, base_asset, 1 / price FROM prices
),
routes AS (
    SELECT DISTINCT
        date, 'MUNT' AS asset, []::VARCHAR[] AS names, 1::DOUBLE AS rate, ['MUNT'] AS seen
    FROM prices
    UNION ALL
    SELECT l.date, l.asset, [l.symbol] || names, factor * rate, seen || [l.asset]
    FROM routes r JOIN links l ON l.date = r.date AND l.next = r.asset
    WHERE NOT list_contains(seen, l.asset)
)
SELECT DISTINCT ON (date, asset)
    date, asset,
    len(names)::INT AS hops,
    if(names = [], '', array_to_string(names, '>')) AS route,
    rate
FROM (SELECT DISTINCT date FROM prices)
CROSS JOIN (SELECT DISTINCT unnest([base_asset, quote_asset]) AS asset FROM markets)
LEFT JOIN routes USING (date, asset)
ORDER BY len(names), names
