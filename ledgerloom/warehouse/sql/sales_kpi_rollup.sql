SELECT (4 - bit_count(grouping(year, quarter, region, country_name)))::INTEGER AS depth,
    year, quarter, region, country_name, ${sales_kpi_columns}
FROM (${sales_with_parents})
GROUP BY ROLLUP (year, quarter, region, country_name)
HAVING count(*) > 0
