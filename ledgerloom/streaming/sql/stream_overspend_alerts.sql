WITH running AS (
    SELECT customer_id, year(date)::INTEGER AS year, line_no, date, count(*) OVER account AS rows_seen,
        sum(budget_amount) OVER account AS running_budget, sum(actual_amount) OVER account AS running_actual
    FROM posted_transactions
    WHERE customer_id <> 'ANONYMOUS' AND budget_amount IS NOT NULL AND actual_amount IS NOT NULL
    WINDOW account AS (PARTITION BY customer_id, year(date) ORDER BY line_no)
)
SELECT DISTINCT ON (customer_id, year) * FROM running
WHERE rows_seen >= 3 AND running_budget > 0 AND running_actual * 4 > running_budget * 5
ORDER BY line_no
