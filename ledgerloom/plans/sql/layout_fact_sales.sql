SELECT 'date_product' AS layout, date_key AS first_key, product_key AS second_key,
    count(*) AS row_count, sum(net_sales) AS net_sales
FROM fact_sales GROUP BY 2, 3
UNION ALL
SELECT 'segment_country', segment_key, country_key, count(*), sum(net_sales) FROM fact_sales GROUP BY 2, 3
