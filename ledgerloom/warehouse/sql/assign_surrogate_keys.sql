SELECT feed_id, (SELECT coalesce(max(sales_key), 0) FROM fact_sales) + row_number() OVER (ORDER BY feed_id) AS sales_key
FROM (SELECT DISTINCT feed_id FROM sales_feed)
