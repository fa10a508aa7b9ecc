WITH labels AS (
    SELECT column_name, label, count(*) AS n
    FROM posted_transactions UNPIVOT (label FOR column_name IN (segment, product_category, country))
    GROUP BY ALL
),
fills (column_name, fill_number, fill_text) AS (
    SELECT column_name, median(amount::DOUBLE), NULL
    FROM posted_transactions UNPIVOT (amount FOR column_name IN (budget_amount, actual_amount, cost, revenue, claim_amount))
    GROUP BY 1
    UNION ALL SELECT 'date', NULL, max(date)::VARCHAR FROM posted_transactions
    UNION ALL SELECT column_name, NULL, first(label ORDER BY n DESC, label) FROM labels GROUP BY 1
)
SELECT * FROM (${ledger_after_fills})
