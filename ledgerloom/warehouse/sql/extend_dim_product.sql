SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY min(feed_id)) AS product_key,
    product_name, product_category, TIMESTAMP '2021-07-01' AS created_date, TIMESTAMP '2021-07-01' AS modified_date
FROM sales_feed AS sent
ANTI JOIN dim_product AS known
    ON known.product_name = sent.product_name AND known.product_category IS NOT DISTINCT FROM sent.product_category
WHERE length(product_name) <= 50 AND coalesce(length(product_category), 0) <= 50
GROUP BY product_name, product_category
