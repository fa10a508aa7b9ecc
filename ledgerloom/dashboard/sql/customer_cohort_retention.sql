WITH ledger AS (SELECT year(date) * 12 + month(date) AS month, * FROM posted_transactions),
customers AS (
    SELECT customer_id, strftime(min(date), '%Y-%m') AS cohort, min(month) AS first_month,
        min(month) FILTER (churn_flag = 1) AS first_churn
    FROM ledger WHERE customer_id <> 'ANONYMOUS' GROUP BY 1
),
followed AS (SELECT *, unnest(generate_series(first_month, (SELECT max(month) FROM ledger))) AS month FROM customers)
SELECT cohort, (month - first_month)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS cohort_size,
    count(DISTINCT customer_id) FILTER (line_no IS NOT NULL) AS active_customers,
    count(DISTINCT customer_id) FILTER (first_churn <= month) AS churned_customers,
    1 - churned_customers / cohort_size AS retention_rate,
    coalesce(sum(revenue), 0) AS revenue
FROM followed LEFT JOIN ledger USING (customer_id, month)
GROUP BY 1, 2
