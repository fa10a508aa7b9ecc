WITH fields AS (
    SELECT line_no, column_name, text,
        max(text) FILTER (column_name = 'transaction_id') OVER (PARTITION BY line_no) AS transaction_id
    FROM (${raw_fields})
),
records AS (SELECT transaction_id, line_no, list(text ORDER BY column_name) AS record FROM fields GROUP BY ALL),
differing AS (SELECT transaction_id, column_name FROM fields GROUP BY ALL HAVING count(DISTINCT [text]) > 1)
SELECT transaction_id, count(*) AS row_count, min(line_no) AS first_line, max(line_no) AS last_line,
    count(DISTINCT record) AS versions,
    (
        SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM differing
        WHERE differing.transaction_id IS NOT DISTINCT FROM records.transaction_id
    ) AS differing_columns
FROM records
GROUP BY transaction_id
HAVING count(*) > 1
