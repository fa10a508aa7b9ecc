SELECT days.region, days.date,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (churn_flag = 1) AS churned_customers,
    1 - churned_customers / customers AS retention_rate,
    coalesce(
        sum(claim_amount) FILTER (product_category = 'Insurance')
        / nullif(sum(revenue) FILTER (product_category = 'Insurance'), 0), 0
    ) AS loss_ratio
FROM (SELECT DISTINCT region, date FROM posted_transactions) AS days
JOIN posted_transactions AS ledger
    ON ledger.region IS NOT DISTINCT FROM days.region AND ledger.date BETWEEN days.date - 89 AND days.date
GROUP BY 1, 2
