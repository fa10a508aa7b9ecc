WITH ranked AS (
    SELECT year, country_name, segment_name, product_name,
        coalesce(sum(profit), 0) AS total_profit, coalesce(sum(net_sales), 0) AS total_sales,
        (row_number() OVER (PARTITION BY year, country_name, segment_name ORDER BY total_profit DESC, product_name))::INTEGER
            AS position
    FROM (${sales_with_parents}) WHERE product_name IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT leader.year, leader.country_name, leader.segment_name, leader.position, leader.product_name,
    leader.total_profit, leader.total_sales, earlier.position AS prior_position
FROM ranked AS leader
LEFT JOIN ranked AS earlier ON earlier.year = leader.year - 1 AND earlier.product_name = leader.product_name
    AND earlier.country_name IS NOT DISTINCT FROM leader.country_name
    AND earlier.segment_name IS NOT DISTINCT FROM leader.segment_name
WHERE leader.position <= 5
