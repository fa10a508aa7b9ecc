-- The twelve KPIs of a table `ledger` for each value in a table `slices`; both have a column `slice`.
WITH spreads AS (
    SELECT slice, stddev_samp(actual_amount - budget_amount) AS spread
    FROM ledger
    JOIN (SELECT DISTINCT slice, customer_id, segment, region, country FROM ledger) AS dimension
        USING (slice, customer_id)
    WHERE dimension.region IS NOT NULL
    GROUP BY slice, dimension.region
)
SELECT slice,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(cost), 0)::DOUBLE AS total_cost,
    coalesce(sum(revenue - cost), 0)::DOUBLE AS total_profit,
    coalesce(sum(budget_amount), 0)::DOUBLE AS total_budget,
    coalesce(sum(actual_amount), 0)::DOUBLE AS total_actual_spend,
    avg(actual_amount - budget_amount) AS avg_budget_variance,
    avg((actual_amount - budget_amount) / nullif(budget_amount, 0)) AS avg_budget_variance_pct,
    CASE WHEN sum(revenue) FILTER (product_category = 'Insurance') > 0
        THEN coalesce(sum(claim_amount) FILTER (product_category = 'Insurance'), 0)
            / sum(revenue) FILTER (product_category = 'Insurance')
        ELSE 0 END AS loss_ratio,
    greatest(count(DISTINCT customer_id), 1) AS total_customers,
    1 - coalesce(sum(churn_flag), 0) / total_customers AS retention_rate,
    coalesce(sum(orders_count), 0) / total_customers AS avg_orders_per_customer,
    (SELECT avg(spread) FROM spreads WHERE spreads.slice = slices.slice) AS regional_risk_exposure
FROM slices LEFT JOIN ledger USING (slice)
GROUP BY slice
