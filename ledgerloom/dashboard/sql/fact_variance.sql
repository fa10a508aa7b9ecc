SELECT line_no, budget_amount, actual_amount, variance FROM (${star_fact_transactions})
