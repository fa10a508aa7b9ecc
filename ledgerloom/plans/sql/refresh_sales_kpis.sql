SELECT year, month_name, segment_name, country_name, product_name, ${sales_kpi_columns},
    count(*) FILTER (record_created >= TIMESTAMP '2020-10-01') AS new_rows
FROM (${sales_with_parents})
GROUP BY ALL
