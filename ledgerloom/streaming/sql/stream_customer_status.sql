SELECT customer_id, segment, region, country, churn_flag = 1 AS churned,
    min(date) OVER customer AS first_date, date AS last_date, count(*) OVER customer AS transactions,
    coalesce(sum(orders_count) OVER customer, 0)::BIGINT AS orders, coalesce(sum(revenue) OVER customer, 0) AS revenue
FROM posted_transactions
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY date DESC, line_no DESC) = 1
