SELECT
    config_id, hour_start,
    count(*) FILTER (event = 'delivered') AS delivered,
    count(*) FILTER (event = 'delivery_failed') AS failed,
    count(*) FILTER (event = 'message_processing_failed') AS dropped,
    failed / nullif(delivered + failed, 0) AS failure_rate,
    first(fault ORDER BY fault_lines DESC, fault) AS top_error
FROM (
    SELECT
        *,
        to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
        if(event = 'delivered', NULL, error) AS fault,
        count(fault) OVER (PARTITION BY config_id, hour_start, fault) AS fault_lines
    FROM log_entries
    WHERE event IN ('delivered', 'delivery_failed', 'message_processing_failed')
)
GROUP BY config_id, hour_start
