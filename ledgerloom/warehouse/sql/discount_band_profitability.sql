SELECT band_name, product_category, count(*) AS row_count,
    count(*) FILTER (units_sold > 0 AND profit < 0) AS loss_rows,
    sum(units_sold) AS units_sold, sum(net_sales) AS net_sales, sum(profit) AS profit,
    if(sum(net_sales) = 0, 0, sum(profit) / sum(net_sales)) AS profit_margin,
    if(sum(gross_sales) = 0, 0, sum(discounts) / sum(gross_sales)) AS discount_percentage
FROM fact_sales JOIN dim_discount_band USING (discount_band_key) JOIN dim_product USING (product_key)
GROUP BY 1, 2
