${sales_kpis_by_folded_name}
