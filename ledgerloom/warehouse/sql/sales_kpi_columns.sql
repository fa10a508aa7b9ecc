sum(net_sales) AS total_sales,
sum(profit) AS total_profit,
sum(cogs) AS total_cogs,
sum(discounts) AS total_discounts,
if(sum(net_sales) = 0, 0, sum(profit) / sum(net_sales)) AS profit_margin,
if(sum(gross_sales) = 0, 0, sum(discounts) / sum(gross_sales)) AS discount_percentage,
if(sum(net_sales) = 0, 0, sum(cogs) / sum(net_sales)) AS loss_ratio
