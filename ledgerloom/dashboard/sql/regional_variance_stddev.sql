WITH paired AS (
    SELECT dimension.region, count(actual_amount - budget_amount) AS paired_count,
        stddev_samp(actual_amount - budget_amount) AS paired_stddev
    FROM posted_transactions JOIN (${star_dim_customers}) AS dimension USING (customer_id)
    GROUP BY 1
),
own AS (
    SELECT region, count(actual_amount - budget_amount) AS own_count,
        stddev_samp(actual_amount - budget_amount) AS own_stddev
    FROM posted_transactions GROUP BY 1
)
SELECT * FROM paired JOIN own USING (region)
