SELECT total_revenue FROM (${financial_kpis})
