SELECT * REPLACE (
    budget_amount::DOUBLE AS budget_amount, actual_amount::DOUBLE AS actual_amount, cost::DOUBLE AS cost,
    revenue::DOUBLE AS revenue, claim_amount::DOUBLE AS claim_amount
)
FROM posted_transactions
