WITH shown AS (
    SELECT line_no,
        if(COLUMNS('_amount|cost|revenue') < 0, '-', '')
        || replace(format('{:,}', trunc(abs(COLUMNS('_amount|cost|revenue')))::BIGINT), ',', ' ')
        || ',' || right(COLUMNS('_amount|cost|revenue')::VARCHAR, 2)
    FROM posted_transactions
)
SELECT line_no, transaction_id, date, customer_id, segment, product_category, region, country,
    shown.budget_amount, shown.actual_amount, shown.cost, shown.revenue, claim_flag, shown.claim_amount,
    churn_flag, orders_count
FROM posted_transactions JOIN shown USING (line_no)
