SELECT retention_rate FROM (${financial_kpis})
