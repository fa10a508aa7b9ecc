WITH cells AS (
    SELECT grouping(year, segment, region, product_category)::INTEGER AS level,
        year, segment, region, product_category,
        coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(revenue - cost), 0) AS profit,
        count(DISTINCT customer_id) AS customers,
        1 - count(DISTINCT customer_id) FILTER (churn_flag = 1) / customers AS retention_rate,
        coalesce((coalesce(sum(actual_amount), 0) - sum(budget_amount)) / nullif(sum(budget_amount), 0), 0)
            AS budget_variance_pct,
        coalesce(sum(claim_amount) FILTER (insured) / nullif(sum(revenue) FILTER (insured), 0), 0) AS loss_ratio
    FROM (SELECT year(date)::INTEGER AS year, product_category = 'Insurance' AS insured, * FROM posted_transactions)
    GROUP BY CUBE (year, segment, region, product_category)
    HAVING count(*) > 0
)
SELECT cells.* EXCLUDE (loss_ratio), all_categories.loss_ratio
FROM cells
JOIN cells AS all_categories ON all_categories.level = cells.level | 1
    AND all_categories.year IS NOT DISTINCT FROM cells.year
    AND all_categories.segment IS NOT DISTINCT FROM cells.segment
    AND all_categories.region IS NOT DISTINCT FROM cells.region
