SELECT regional_risk_exposure FROM (${financial_kpis})
