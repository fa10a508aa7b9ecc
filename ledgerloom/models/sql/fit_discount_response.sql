WITH centred AS (
    SELECT product_category, product_key,
        discounts / gross_sales - avg(discounts / gross_sales) OVER product AS x,
        ln(units_sold) - avg(ln(units_sold)) OVER product AS y
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE units_sold > 0 AND gross_sales > 0 AND discounts IS NOT NULL
    WINDOW product AS (PARTITION BY product_key)
)
SELECT product_category, count(*) AS row_count, count(DISTINCT product_key) AS products,
    if(sum(x * x) >= 1e-9, sum(x * y) / sum(x * x), NULL) AS response
FROM centred
GROUP BY 1
