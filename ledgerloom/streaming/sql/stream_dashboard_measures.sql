SELECT strftime(date, '%Y-%m') AS month_year, region, count(*) AS transactions,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(revenue - cost), 0) AS profit,
    coalesce(
        sum(claim_amount) FILTER (product_category = 'Insurance')
        / nullif(sum(revenue) FILTER (product_category = 'Insurance'), 0), 0
    ) AS loss_ratio,
    coalesce((coalesce(sum(actual_amount), 0) - sum(budget_amount)) / nullif(sum(budget_amount), 0), 0)
        AS budget_variance_pct,
    count(DISTINCT customer_id) AS customers,
    1 - count(DISTINCT customer_id) FILTER (churn_flag = 1) / customers AS retention_rate
FROM posted_transactions
GROUP BY 1, 2
