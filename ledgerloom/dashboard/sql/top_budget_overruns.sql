SELECT year, quarter, region,
    (row_number() OVER (slice ORDER BY variance DESC, line_no))::INTEGER AS position,
    line_no, transaction_id, customer_id, variance, variance / sum(variance) OVER slice AS overrun_share
FROM (
    SELECT year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
        actual_amount::DECIMAL(38, 2) - budget_amount AS variance, *
    FROM posted_transactions
)
WHERE variance > 0
WINDOW slice AS (PARTITION BY year, quarter, region)
QUALIFY position <= 10
