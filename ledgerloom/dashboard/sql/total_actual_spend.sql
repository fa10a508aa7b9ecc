SELECT total_actual_spend FROM (${financial_kpis})
