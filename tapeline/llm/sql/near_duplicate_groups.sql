WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS text_no, doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS parts
    FROM documents
),
words AS (
    SELECT text_no, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT text_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5
),
sizes AS (
    SELECT text_no, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (text_no)
    GROUP BY text_no, doc_id
),
meetings AS (
    SELECT a.text_no AS a_no, b.text_no AS b_no, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a.doc_id AS source_id, b.doc_id AS target_id
    FROM meetings JOIN sizes a ON a.text_no = a_no JOIN sizes b ON b.text_no = b_no
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target_id FROM reached JOIN links ON other_id = source_id
)
SELECT
    doc_id, n_shingles, min(other_id) AS component_id,
    doc_id IS NOT DISTINCT FROM min(other_id) AS kept
FROM sizes LEFT JOIN reached USING (doc_id)
GROUP BY text_no, doc_id, n_shingles
