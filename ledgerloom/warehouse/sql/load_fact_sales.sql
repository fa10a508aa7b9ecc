WITH sales AS (
    SELECT *, min(feed_id) OVER (PARTITION BY product_name, product_category) AS product_since,
        min(feed_id) OVER (PARTITION BY segment_name) AS segment_since,
        min(feed_id) OVER (PARTITION BY country_name) AS country_since
    FROM (${load_sales_feed})
    JOIN (${resolve_dimension_keys}) USING (feed_id)
    JOIN (SELECT feed_id, discount_band_key FROM (${assign_discount_band})) USING (feed_id)
    JOIN (SELECT DISTINCT feed_id, record_created, omitted FROM sales_feed) USING (feed_id)
)
SELECT sales_key, coalesce(date_key, strftime(sale_date, '%Y%m%d')::BIGINT) AS date_key,
    coalesce(product_key, (SELECT coalesce(max(product_key), 0) FROM dim_product)
        + dense_rank() OVER (PARTITION BY product_key ORDER BY product_since)) AS product_key,
    coalesce(segment_key, (SELECT coalesce(max(segment_key), 0) FROM dim_segment)
        + dense_rank() OVER (PARTITION BY segment_key ORDER BY segment_since)) AS segment_key,
    coalesce(country_key, (SELECT coalesce(max(country_key), 0) FROM dim_country)
        + dense_rank() OVER (PARTITION BY country_key ORDER BY country_since)) AS country_key,
    discount_band_key, units_sold, manufacturing_price, sale_price, gross_sales, discounts, net_sales, cogs, profit,
    coalesce(record_created, if(list_contains(omitted, 'record_created'), TIMESTAMP '2021-07-01', NULL)) AS record_created
FROM sales
