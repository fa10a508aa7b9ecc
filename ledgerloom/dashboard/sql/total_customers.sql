SELECT total_customers FROM (${financial_kpis})
