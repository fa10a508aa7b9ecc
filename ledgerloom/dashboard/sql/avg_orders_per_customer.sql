SELECT avg_orders_per_customer FROM (${financial_kpis})
