SELECT year, month_name, segment_name, country_name, product_name, ${sales_kpi_columns}
FROM (${sales_with_parents})
GROUP BY ALL
