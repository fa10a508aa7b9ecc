-- The cleaned ledger, its gaps filled from a table `fills`.
WITH fields AS (
    SELECT line_no, column_name, text, flag, whole_number,
        coalesce(amount, fill_number) AS amount,
        coalesce(label, fill_text) AS label,
        coalesce(day, TRY_CAST(fill_text AS DATE)) AS day
    FROM (${readable_fields}) LEFT JOIN fills USING (column_name)
    WHERE is_kept
)
SELECT line_no,
    max(text) FILTER (column_name = 'transaction_id') AS transaction_id,
    max(day) FILTER (column_name = 'date') AS date,
    coalesce(max(text) FILTER (column_name = 'customer_id'), 'ANONYMOUS') AS customer_id,
    max(label) FILTER (column_name = 'segment') AS segment,
    max(label) FILTER (column_name = 'product_category') AS product_category,
    replace(max(text) FILTER (column_name = 'region'), 'Westrn Cape', 'Western Cape') AS region,
    max(label) FILTER (column_name = 'country') AS country,
    abs(max(amount) FILTER (column_name = 'budget_amount')) AS budget_amount,
    abs(max(amount) FILTER (column_name = 'actual_amount')) AS actual_amount,
    abs(max(amount) FILTER (column_name = 'cost')) AS cost,
    abs(max(amount) FILTER (column_name = 'revenue')) AS revenue,
    max(flag) FILTER (column_name = 'claim_flag') AS claim_flag,
    max(amount) FILTER (column_name = 'claim_amount') AS claim_amount,
    max(flag) FILTER (column_name = 'churn_flag') AS churn_flag,
    max(whole_number) FILTER (column_name = 'orders_count') AS orders_count,
    max(text) FILTER (column_name = 'notes') AS notes,
    region || ', ' || country AS location
FROM fields
GROUP BY line_no
