FROM (SELECT line_no, column_name, amount FROM (${raw_fields}))
PIVOT (max(amount) FOR column_name IN (budget_amount, actual_amount, cost, revenue, claim_amount))
