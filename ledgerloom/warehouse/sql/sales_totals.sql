SELECT year, month_name, segment_name, country_name, product_name, total_sales, total_profit, total_cogs, total_discounts
FROM (${sales_kpi_view})
