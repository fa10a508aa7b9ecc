-- Clauses of a WITH list: the keys and the sales that pass the declared rules.
-- The dimensions' keys are taken to be unique and present, and the calendar to be clean.
products AS (
    SELECT product_key FROM dim_product WHERE length(product_name) <= 50 AND coalesce(length(product_category), 0) <= 50
),
segments AS (
    SELECT segment_key FROM dim_segment
    WHERE length(segment_name) <= 50 AND coalesce(length(segment_description), 0) <= 100
),
countries AS (
    SELECT country_key FROM dim_country
    WHERE length(country_name) <= 50 AND coalesce(length(country_code), 0) <= 3 AND coalesce(length(region), 0) <= 50
),
bands AS (
    SELECT discount_band_key FROM dim_discount_band
    WHERE length(band_name) <= 20 AND coalesce(greatest(abs(min_discount), abs(max_discount)), 0) < 1000
),
different_sales AS (SELECT DISTINCT * FROM fact_sales),
sales AS (
    SELECT * FROM (SELECT * FROM different_sales QUALIFY count(*) OVER (PARTITION BY sales_key) = 1)
    WHERE COLUMNS(* EXCLUDE (record_created)) IS NOT NULL
),
published AS (
    SELECT * FROM sales
    WHERE date_key IN (SELECT date_key FROM dim_date) AND product_key IN (FROM products)
        AND segment_key IN (FROM segments) AND country_key IN (FROM countries) AND discount_band_key IN (FROM bands)
)
