SELECT feed_id, discount_pct, min(bands.discount_band_key) AS discount_band_key,
    first(band_name ORDER BY bands.discount_band_key) AS band_name,
    count(bands.discount_band_key)::INTEGER AS matching_bands
FROM (SELECT DISTINCT * FROM sales_feed)
LEFT JOIN dim_discount_band AS bands ON discount_pct BETWEEN min_discount AND max_discount
GROUP BY 1, 2
