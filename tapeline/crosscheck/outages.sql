-- Each close that does not follow a close, with the next connection of its process.
WITH events AS (
    SELECT *, row_number() OVER process AS n, lag(event) OVER process AS event_before
    FROM log_entries
    WHERE event IN ('ws_closed', 'ws_connected')
    WINDOW process AS (PARTITION BY process_id, config_id ORDER BY logged_at, line_id)
)
SELECT
    line_id, process_id, config_id,
    logged_at AS down_at,
    min(logged_at) FILTER (event = 'ws_connected') OVER later AS up_at,
    (epoch_us(up_at) - epoch_us(down_at)) // 1000 AS duration_ms,
    coalesce(min(n) FILTER (event = 'ws_connected') OVER later, max(n) OVER later + 1) - n AS closes
FROM events
WINDOW later AS (PARTITION BY process_id, config_id ORDER BY n DESC)
QUALIFY event = 'ws_closed' AND event_before IS DISTINCT FROM 'ws_closed'
