WITH keyed AS (
    SELECT DISTINCT feed_id,
        (SELECT min(date_key) FROM dim_date WHERE date = sale.sale_date) AS date_key,
        (
            SELECT min(product_key) FROM dim_product
            WHERE product_name = sale.product_name AND product_category IS NOT DISTINCT FROM sale.product_category
        ) AS product_key,
        (SELECT min(segment_key) FROM dim_segment WHERE segment_name = sale.segment_name) AS segment_key,
        (SELECT min(country_key) FROM dim_country WHERE country_name = sale.country_name) AS country_key
    FROM sales_feed AS sale
)
SELECT *, date_key IS NOT NULL AND product_key IS NOT NULL AND segment_key IS NOT NULL AND country_key IS NOT NULL
    AS resolved
FROM keyed
