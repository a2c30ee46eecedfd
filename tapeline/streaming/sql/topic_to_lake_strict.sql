SELECT *, if(sum(malformed) OVER () > 0, 0, records) AS rows_committed
FROM (
    SELECT
        partition_no,
        count(*) AS records,
        count(value) FILTER (symbol IS NULL) AS malformed,
        min(offset_no) FILTER (value IS NOT NULL AND symbol IS NULL) AS first_bad_offset
    FROM topic_records LEFT JOIN topic_trades USING (partition_no, offset_no)
    GROUP BY partition_no
)
