SELECT total_profit FROM (${financial_kpis})
