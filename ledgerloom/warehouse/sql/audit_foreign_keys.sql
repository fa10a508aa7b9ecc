WITH orphans (column_name, key_value, net_sales, sales_key) AS (
    SELECT 'date_key', date_key, net_sales, sales_key FROM fact_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'product_key', product_key, net_sales, sales_key FROM fact_sales ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'segment_key', segment_key, net_sales, sales_key FROM fact_sales ANTI JOIN dim_segment USING (segment_key)
    UNION ALL
    SELECT 'country_key', country_key, net_sales, sales_key FROM fact_sales ANTI JOIN dim_country USING (country_key)
    UNION ALL
    SELECT 'discount_band_key', discount_band_key, net_sales, sales_key
    FROM fact_sales ANTI JOIN dim_discount_band USING (discount_band_key)
)
SELECT column_name, key_value, count(*) AS row_count, sum(net_sales) AS net_sales, min(sales_key) AS first_sales_key
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY 1, 2
