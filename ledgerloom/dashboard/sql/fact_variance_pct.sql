SELECT line_no, budget_amount, variance, variance_pct FROM (${star_fact_transactions})
