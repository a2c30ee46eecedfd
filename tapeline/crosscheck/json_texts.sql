-- Feed messages and log lines that are strict JSON. DuckDB alone also admits NaN and extra commas.
SELECT *
FROM (
    SELECT 'feed' AS source, message_id AS id, value AS text FROM feed_messages
    UNION
    SELECT 'log', line_id, line FROM producer_logs
)
WHERE json_valid(text)
  AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
