SELECT year, month_name, segment_name, country_name, count(*) AS row_count, ${sales_kpi_columns}
FROM (SELECT DISTINCT * FROM (${sales_with_parents}))
GROUP BY ALL
