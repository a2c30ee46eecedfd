WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS text_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts
    FROM documents
),
words AS (
    SELECT text_no, doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM texts
),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
earliest AS (SELECT run, min(doc_id) AS first_id FROM windows GROUP BY run),
marked AS (
    SELECT text_no, place, word, coalesce(bool_or(first_id < doc_id) OVER behind, false) AS goes
    FROM windows LEFT JOIN earliest USING (run)
    WINDOW behind AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (text_no)
GROUP BY text_no, doc_id
