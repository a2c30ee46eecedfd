SELECT
    partition_no,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM topic_records) AS record_share,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    min(offset_no) AS min_offset,
    max(offset_no) AS max_offset,
    max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (stride > 1) AS offset_gaps,
    first(hex(key) ORDER BY key_records DESC, key) AS top_key_hex,
    max(key_records) AS top_key_records
FROM (
    SELECT
        *,
        offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS stride,
        count(key) OVER (PARTITION BY partition_no, key) AS key_records
    FROM topic_records
)
GROUP BY partition_no
