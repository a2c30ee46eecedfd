WITH versions AS (
    SELECT * EXCLUDE (place, stage), list(stage ORDER BY place) AS holders
    FROM (SELECT DISTINCT * FROM sightings)
    GROUP BY ALL
),
present AS (SELECT DISTINCT symbol, agg_trade_id, place, stage FROM sightings)
SELECT
    versions.* EXCLUDE (holders),
    array_to_string(holders, ',') AS held_by,
    string_agg(stage, ',' ORDER BY place) AS lacking_in
FROM versions JOIN present USING (symbol, agg_trade_id)
WHERE NOT list_contains(holders, stage)
GROUP BY ALL
