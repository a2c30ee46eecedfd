-- Each log line with a valid timestamp, once.
SELECT DISTINCT line_id, process_id, config_id, event, error, logged_at
FROM producer_logs
JOIN (
    SELECT
        id AS line_id,
        max(text) FILTER (field = 'event') AS event,
        max(text) FILTER (field = 'error') AS error,
        TRY_CAST(max(text) FILTER (
            field = 'timestamp' AND text >= '0001'
            AND regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{6})?Z')
        ) AS TIMESTAMPTZ) AS logged_at
    FROM json_members
    WHERE source = 'log' AND level = 'envelope' AND json_type = 'string'
    GROUP BY id
) USING (line_id)
WHERE logged_at IS NOT NULL
