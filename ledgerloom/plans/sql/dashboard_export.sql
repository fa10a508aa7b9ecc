${financial_kpis}
