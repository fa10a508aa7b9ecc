SELECT year, month_name, segment_name, country_name, product_name, discount_percentage
FROM (${sales_kpi_view})
