SELECT line_no, revenue, cost, profit FROM (${star_fact_transactions})
