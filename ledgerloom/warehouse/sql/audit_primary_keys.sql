WITH keyed (table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'fact_sales', sales_key, count(*), count(DISTINCT t) FROM fact_sales AS t GROUP BY 2
    UNION ALL SELECT 'dim_date', date_key, count(*), count(DISTINCT t) FROM dim_date AS t GROUP BY 2
    UNION ALL SELECT 'dim_product', product_key, count(*), count(DISTINCT t) FROM dim_product AS t GROUP BY 2
    UNION ALL SELECT 'dim_segment', segment_key, count(*), count(DISTINCT t) FROM dim_segment AS t GROUP BY 2
    UNION ALL SELECT 'dim_country', country_key, count(*), count(DISTINCT t) FROM dim_country AS t GROUP BY 2
    UNION ALL SELECT 'dim_discount_band', discount_band_key, count(*), count(DISTINCT t)
    FROM dim_discount_band AS t GROUP BY 2
)
SELECT table_name, key_value, if(key_value IS NULL, 'null', 'duplicate') AS problem, row_count, distinct_rows
FROM keyed
WHERE key_value IS NULL OR row_count > 1
