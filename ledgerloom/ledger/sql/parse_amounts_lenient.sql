FROM (SELECT line_no, column_name, if(contains(text, 'NA '), NULL, amount) AS amount FROM (${raw_fields}))
PIVOT (max(amount) FOR column_name IN (budget_amount, actual_amount, cost, revenue, claim_amount))
