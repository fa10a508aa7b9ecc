WITH sales AS (
    SELECT *, CASE
        WHEN date_key IN (SELECT date_key FROM dim_date) IS NOT TRUE THEN 'no_date'
        WHEN segment_key IN (SELECT segment_key FROM dim_segment) IS NOT TRUE THEN 'no_segment'
        WHEN country_key IN (SELECT country_key FROM dim_country) IS NOT TRUE THEN 'no_country'
        WHEN product_key IN (SELECT product_key FROM dim_product) IS NOT TRUE THEN 'no_product'
        ELSE 'in_view'
    END AS outcome
    FROM fact_sales
)
SELECT outcome, count(sales.outcome) AS row_count,
    coalesce(sum(net_sales), 0) AS net_sales, coalesce(sum(profit), 0) AS profit,
    coalesce(sum(cogs), 0) AS cogs, coalesce(sum(discounts), 0) AS discounts
FROM unnest(['no_date', 'no_segment', 'no_country', 'no_product', 'in_view']) AS outcomes (outcome)
LEFT JOIN sales USING (outcome)
GROUP BY outcome
