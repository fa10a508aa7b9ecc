WITH dim_segment AS (
    SELECT segment_key,
        min_by(segment_name, segment_key) OVER (PARTITION BY lower(strip_accents(segment_name))) AS segment_name
    FROM main.dim_segment
),
dim_country AS (
    SELECT country_key,
        min_by(country_name, country_key) OVER (PARTITION BY lower(strip_accents(country_name))) AS country_name
    FROM main.dim_country
),
dim_product AS (
    SELECT product_key,
        min_by(product_name, product_key) OVER (PARTITION BY lower(strip_accents(product_name))) AS product_name
    FROM main.dim_product
)
FROM (${sales_kpi_view})
