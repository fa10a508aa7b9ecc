-- The fields of the rows that are not rejected, and whether their row is the first of its transaction.
WITH fields AS (
    SELECT * FROM (${raw_fields}) WHERE line_no NOT IN (SELECT line_no FROM (${validate_raw_ledger}) WHERE fatal)
)
SELECT *, line_no IN (SELECT min(line_no) FROM fields WHERE column_name = 'transaction_id' GROUP BY text) AS is_kept
FROM fields
