SELECT (SELECT coalesce(max(country_key), 0) FROM dim_country) + row_number() OVER (ORDER BY min(feed_id)) AS country_key,
    country_name,
    first(country_code ORDER BY feed_id) FILTER (length(country_code) <= 3) AS country_code,
    first(region ORDER BY feed_id) FILTER (length(region) <= 50) AS region
FROM sales_feed ANTI JOIN dim_country USING (country_name)
WHERE length(country_name) <= 50
GROUP BY country_name
