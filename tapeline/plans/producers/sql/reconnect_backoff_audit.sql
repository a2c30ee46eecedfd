WITH waits AS (
    SELECT
        id AS line_id,
        max(TRY_CAST(text AS DOUBLE)) FILTER (field = 'retry_in') AS retry_in,
        max(TRY_CAST(text AS DOUBLE)) FILTER (field = 'backoff') AS backoff
    FROM json_members
    WHERE source = 'log' AND level = 'envelope' AND json_type IN ('integer', 'number')
    GROUP BY id
),
retries AS (
    SELECT *, retry_in - backoff AS jitter
    FROM log_entries LEFT JOIN waits USING (line_id)
    WHERE event = 'ws_reconnect'
),
judged AS (
    SELECT
        *,
        lag(least(2 * backoff, 60), 1, 1) OVER process AS doubled,
        (epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER process) / 1e6
            - lag(retry_in) OVER process AS attempt_seconds
    FROM retries
    WINDOW process AS (PARTITION BY process_id, config_id, jitter IS NULL ORDER BY logged_at, line_id)
)
SELECT
    process_id, config_id,
    count(*) AS reconnects,
    sum(retry_in) AS waited_seconds,
    max(backoff) AS max_backoff,
    count(jitter) FILTER (backoff <> doubled AND (backoff <> 1 OR attempt_seconds < 4.95)) AS off_schedule,
    count(*) FILTER (retry_in NOT BETWEEN backoff AND backoff + 1) AS bad_jitter,
    count(jitter) >= 6 AND max(jitter) - min(jitter) < 0.05 AS fixed_jitter,
    count(*) - count(jitter) AS unreadable
FROM judged
GROUP BY ALL
