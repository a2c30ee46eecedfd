-- The topic records that decode. Each step reads one field from the hex digits that are left.
WITH RECURSIVE reading AS (
    SELECT partition_no, offset_no, 1 AS step, hex(value)[11:] AS rest, []::VARCHAR[] AS v
    FROM topic_records
    UNION ALL
    SELECT partition_no, offset_no, step + 1, rest[len(varint) + 2 * size + 1:], v || [field]
    FROM (
        SELECT
            *,
            regexp_extract(rest, '^([89A-F].){0,9}[0-7].') AS varint,
            list_sum([
                (('0x' || varint[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << (7 * i)
                FOR i IN range(len(varint) // 2)
            ]) AS zigzag,
            if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
            step IN (1, 3, 4) AS is_text,
            if(is_text, TRY_CAST(number AS INT), 0)::BIGINT AS size,
            CASE
                WHEN is_text THEN try(decode(unhex(substr(rest, len(varint) + 1, 2 * size))))
                WHEN step = 8 THEN map(['00', '01'], ['false', 'true'])[varint]
                ELSE TRY_CAST(number AS BIGINT)::VARCHAR
            END AS field
        FROM reading
        WHERE step <= 9
    )
    WHERE field IS NOT NULL AND size >= 0 AND len(varint) + 2 * size <= len(rest)
)
SELECT
    partition_no, offset_no, key, sent_at,
    v[1] AS symbol,
    v[2]::BIGINT AS agg_trade_id,
    v[3] AS price,
    v[4] AS quantity,
    v[5]::BIGINT AS first_trade_id,
    v[6]::BIGINT AS last_trade_id,
    v[7]::BIGINT AS trade_time,
    v[8]::BOOLEAN AS is_buyer_maker,
    v[9]::BIGINT AS ingestion_time
FROM reading JOIN topic_records USING (partition_no, offset_no)
WHERE step = 10
