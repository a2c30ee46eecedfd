WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, string_split(text, chr(10)) AS parts
    FROM documents
),
lines AS (
    SELECT page, source, position, line, trim(line, E' \t\r\f' || chr(11)) AS content
    FROM (SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM pages)
),
totals AS (SELECT source, count(*) AS total FROM pages GROUP BY source),
boilerplate AS (
    SELECT source, content, true AS goes
    FROM lines JOIN totals USING (source)
    WHERE content <> ''
    GROUP BY source, content, total
    HAVING count(DISTINCT page) >= 5 AND count(DISTINCT page) / total > 0.01
),
cleaned AS (
    SELECT
        page,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL), '') AS text,
        count(*) AS n_lines,
        count(goes) AS n_lines_removed
    FROM lines LEFT JOIN boilerplate USING (source, content)
    GROUP BY page
)
SELECT
    doc_id, text,
    coalesce(n_lines, 0)::INTEGER AS n_lines,
    coalesce(n_lines_removed, 0)::INTEGER AS n_lines_removed
FROM pages LEFT JOIN cleaned USING (page)
