SELECT total_budget FROM (${financial_kpis})
