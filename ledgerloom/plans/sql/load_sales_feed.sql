WITH sent AS (
    SELECT DISTINCT * REPLACE (coalesce(discounts, if(list_contains(omitted, 'discounts'), 0, NULL)) AS discounts)
    FROM sales_feed
),
rounded AS (
    SELECT feed_id, TRY_CAST(round(COLUMNS('units_sold|_price|_sales|discounts|cogs|profit'), 2) AS DECIMAL(18, 2))
    FROM sent
),
measures AS (SELECT * FROM rounded WHERE COLUMNS(*) IS NOT NULL)
SELECT feed_id,
    (SELECT coalesce(max(sales_key), 0) FROM fact_sales) + row_number() OVER (ORDER BY feed_id) AS sales_key,
    sale_date, product_name, product_category, segment_name, country_name, band_name, measures.* EXCLUDE (feed_id)
FROM sent JOIN measures USING (feed_id) JOIN (${assign_discount_band}) USING (feed_id)
WHERE matching_bands > 0 AND sale_date IS NOT NULL AND length(product_name) <= 50 AND length(segment_name) <= 50
    AND length(country_name) <= 50 AND coalesce(length(product_category), 0) <= 50
