SELECT
    symbol, in_feed, in_topic, in_lake, in_curated,
    count(*) AS trades, min(agg_trade_id) AS min_id, max(agg_trade_id) AS max_id
FROM (
    SELECT
        symbol, agg_trade_id,
        bool_or(stage = 'feed') AS in_feed,
        bool_or(stage = 'topic') AS in_topic,
        bool_or(stage = 'lake') AS in_lake,
        bool_or(stage = 'curated') AS in_curated
    FROM sightings
    GROUP BY ALL
)
GROUP BY ALL
