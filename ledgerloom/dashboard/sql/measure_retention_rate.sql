SELECT year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, segment, country,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (churn_flag = 1) AS churned_customers,
    1 - churned_customers / customers AS retention_rate
FROM posted_transactions
GROUP BY 1, 2, 3, 4
