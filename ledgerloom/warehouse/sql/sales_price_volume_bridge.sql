WITH yearly AS (
    SELECT year, product_key, product_category, sum(units_sold) AS units, sum(net_sales) AS sales
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    WHERE units_sold IS NOT NULL AND net_sales IS NOT NULL
    GROUP BY ALL
),
now AS (SELECT * FROM yearly WHERE units > 0),
earlier AS (SELECT * REPLACE (year + 1 AS year) FROM now)
SELECT year, coalesce(now.product_category, earlier.product_category) AS product_category,
    coalesce(sum(earlier.sales), 0) AS prior_sales,
    coalesce(sum((now.units - earlier.units) * (earlier.sales / earlier.units)), 0) AS volume_effect,
    coalesce(sum(now.sales - now.units * (earlier.sales / earlier.units)), 0) AS price_effect,
    coalesce(sum(now.sales) FILTER (earlier.sales IS NULL), 0) AS new_sales,
    coalesce(sum(earlier.sales) FILTER (now.sales IS NULL), 0) AS lost_sales,
    coalesce(sum(now.sales), 0) AS current_sales
FROM now FULL JOIN earlier USING (year, product_key)
WHERE year IN (SELECT year FROM yearly) AND year > (SELECT min(year) FROM yearly)
GROUP BY 1, 2
