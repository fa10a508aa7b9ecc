SELECT avg_budget_variance_pct FROM (${financial_kpis})
