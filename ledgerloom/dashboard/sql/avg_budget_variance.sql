SELECT avg_budget_variance FROM (${financial_kpis})
