SELECT sales_key, date, year, month_name, segment_name, country_name, product_name,
    units_sold, manufacturing_price, sale_price, gross_sales, discounts, net_sales, cogs, profit
FROM (${sales_with_parents})
