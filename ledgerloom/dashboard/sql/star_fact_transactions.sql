SELECT line_no, transaction_id, date, customer_id, product_category,
    budget_amount::DOUBLE AS budget_amount, actual_amount::DOUBLE AS actual_amount,
    cost::DOUBLE AS cost, revenue::DOUBLE AS revenue,
    claim_flag, claim_amount::DOUBLE AS claim_amount, churn_flag, orders_count,
    (revenue - cost)::DOUBLE AS profit,
    (actual_amount - budget_amount)::DOUBLE AS variance,
    variance / nullif(budget_amount, 0) AS variance_pct
FROM posted_transactions
