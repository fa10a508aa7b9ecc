SELECT (SELECT coalesce(max(segment_key), 0) FROM dim_segment) + row_number() OVER (ORDER BY min(feed_id)) AS segment_key,
    segment_name,
    first(segment_description ORDER BY feed_id) FILTER (length(segment_description) <= 100) AS segment_description,
    TIMESTAMP '2021-07-01' AS created_date
FROM sales_feed ANTI JOIN dim_segment USING (segment_name)
WHERE length(segment_name) <= 50
GROUP BY segment_name
