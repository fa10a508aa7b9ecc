WITH everything AS (
    SELECT 'dim_date' AS table_name, date_key AS row_key, * FROM dim_date
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, product_key AS row_key, * FROM dim_product
    UNION ALL BY NAME SELECT 'dim_segment' AS table_name, segment_key AS row_key, * FROM dim_segment
    UNION ALL BY NAME SELECT 'dim_country' AS table_name, country_key AS row_key, * FROM dim_country
    UNION ALL BY NAME SELECT 'dim_discount_band' AS table_name, discount_band_key AS row_key, * FROM dim_discount_band
    UNION ALL BY NAME SELECT DISTINCT 'sales_feed' AS table_name, feed_id AS row_key, * FROM sales_feed
)
SELECT table_name, row_key, column_name, 'too_long' AS problem, length(text)::INTEGER AS text_length
FROM everything UNPIVOT (text FOR column_name IN (
    country_code, day_of_week_name, month_name, band_name, product_name, product_category, segment_name,
    country_name, region, segment_description
))
WHERE length(text) > CASE column_name
    WHEN 'country_code' THEN 3 WHEN 'day_of_week_name' THEN 10 WHEN 'month_name' THEN 20 WHEN 'band_name' THEN 20
    WHEN 'segment_description' THEN 100 ELSE 50 END
UNION ALL
SELECT table_name, row_key, column_name, 'too_large', NULL
FROM everything UNPIVOT (number FOR column_name IN (
    min_discount, max_discount, units_sold, manufacturing_price, sale_price, gross_sales, discounts, net_sales,
    cogs, profit
))
WHERE abs(round(number, 2)) >= if(column_name IN ('min_discount', 'max_discount'), 1000, 10000000000000000)
