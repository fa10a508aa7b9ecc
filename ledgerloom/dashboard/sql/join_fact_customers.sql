SELECT customer_id, segment, region, country, count(*) AS transactions, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(profit), 0) AS profit, coalesce(sum(variance), 0) AS variance
FROM (${star_fact_transactions}) JOIN (${star_dim_customers}) USING (customer_id)
GROUP BY ALL
