SELECT symbol, gap_start, gap_end, count(line_id) AS outages, min(down_at) AS first_down_at
FROM id_gaps
LEFT JOIN (SELECT * FROM outages JOIN producer_configs USING (config_id))
    ON list_contains(symbols, symbol) AND down_at <= time_after AND up_at >= time_before
GROUP BY ALL
