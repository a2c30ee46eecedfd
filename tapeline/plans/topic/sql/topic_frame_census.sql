SELECT
    CASE WHEN value IS NULL THEN 'no_value' WHEN size < 5 THEN 'short' ELSE 'framed' END AS frame,
    CASE WHEN size >= 5 THEN ('0x' || hex(value)[1:2])::INT END AS magic,
    CASE WHEN size >= 5 THEN ('0x' || hex(value)[3:10])::BIGINT END AS schema_id,
    count(*) AS records,
    sum(greatest(size - 5, 0))::BIGINT AS payload_bytes,
    max(greatest(size - 5, 0)) AS max_payload_bytes,
    min(sent_at) AS first_sent,
    max(sent_at) AS last_sent
FROM (SELECT *, octet_length(value) AS size FROM topic_records)
GROUP BY ALL
