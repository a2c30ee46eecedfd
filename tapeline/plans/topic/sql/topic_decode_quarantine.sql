SELECT
    partition_no, offset_no,
    CASE WHEN value IS NULL THEN 'no_value' WHEN symbol IS NULL THEN 'corrupt' ELSE 'ok' END
        AS status,
    t.* EXCLUDE (partition_no, offset_no, key, sent_at)
FROM topic_records LEFT JOIN topic_trades t USING (partition_no, offset_no)
