SELECT year, month_name, segment_name, country_name, product_name, loss_ratio
FROM (${sales_kpi_view})
