SELECT year, month_name, segment_name, country_name, product_name, profit_margin
FROM (${sales_kpi_view})
