WITH fills AS (${ledger_fill_values})
SELECT * FROM (${ledger_after_fills})
