SELECT date_trunc('hour', sent_at) AS window_start, count(*) AS deliveries, count(DISTINCT feed_id) AS distinct_rows,
    count(DISTINCT feed_id) FILTER (sent_at::DATE - sale_date > 1) AS late_rows,
    max(sent_at::DATE - sale_date)::INTEGER AS max_delay_days,
    count(DISTINCT feed_id) FILTER (
        sale_date IS NULL OR product_name IS NULL OR segment_name IS NULL OR country_name IS NULL OR net_sales IS NULL
    ) AS incomplete_rows
FROM sales_feed
GROUP BY 1
