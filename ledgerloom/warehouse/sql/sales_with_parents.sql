SELECT *
FROM fact_sales
JOIN dim_date USING (date_key)
JOIN (SELECT segment_key, segment_name FROM dim_segment) USING (segment_key)
JOIN dim_country USING (country_key)
JOIN dim_product USING (product_key)
