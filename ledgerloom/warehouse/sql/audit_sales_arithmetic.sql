WITH gaps (rule, date_key, gap) AS (
    SELECT 'gross_sales', date_key, gross_sales - units_sold::DECIMAL(19, 2) * sale_price FROM fact_sales
    UNION ALL SELECT 'net_sales', date_key, net_sales - (gross_sales::DECIMAL(19, 2) - discounts) FROM fact_sales
    UNION ALL SELECT 'cogs', date_key, cogs - units_sold::DECIMAL(19, 2) * manufacturing_price FROM fact_sales
    UNION ALL SELECT 'profit', date_key, profit - (net_sales::DECIMAL(19, 2) - cogs) FROM fact_sales
)
SELECT rule, date_key, count(gap) AS checked_rows, count(*) FILTER (abs(gap) > 0.01) AS failed_rows,
    sum(gap) FILTER (abs(gap) > 0.01) AS total_gap, max(abs(gap)) AS largest_gap
FROM gaps
GROUP BY 1, 2
HAVING failed_rows > 0
