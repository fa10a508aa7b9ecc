SELECT total_cost FROM (${financial_kpis})
