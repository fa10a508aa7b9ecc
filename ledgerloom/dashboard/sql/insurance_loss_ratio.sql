SELECT loss_ratio FROM (${financial_kpis})
