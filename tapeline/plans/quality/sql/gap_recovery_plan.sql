SELECT
    g.symbol, gap_start, gap_end, missing,
    count(*) FILTER (nearest = 'lake') AS from_lake,
    count(*) FILTER (nearest = 'topic') AS from_topic,
    count(*) FILTER (nearest = 'feed') AS from_feed,
    missing - count(nearest) AS to_refetch
FROM id_gaps AS g
LEFT JOIN (
    SELECT symbol, agg_trade_id, arg_max(stage, place) AS nearest FROM sightings GROUP BY ALL
) AS s ON s.symbol = g.symbol AND agg_trade_id BETWEEN gap_start AND gap_end
GROUP BY g.symbol, gap_start, gap_end, missing
