-- The last value of each key, at the top level and in "data".
WITH envelope AS (
    SELECT source, t.id, 'envelope' AS level, e.key AS field, e.type, e.value
    FROM json_texts t, json_each(t.text) e
    WHERE json_type(t.text) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY source, t.id, e.key ORDER BY e.id DESC) = 1
),
data AS (
    SELECT source, t.id, 'data' AS level, e.key AS field, e.type, e.value
    FROM envelope t, json_each(t.value) e
    WHERE t.field = 'data' AND t.type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY source, t.id, e.key ORDER BY e.id DESC) = 1
)
SELECT
    source, id, level, field, value ->> '$' AS text,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        WHEN type LIKE '%BIGINT' AND TRY_CAST(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'integer'
        ELSE 'number'
    END AS json_type
FROM (FROM envelope UNION ALL FROM data)
