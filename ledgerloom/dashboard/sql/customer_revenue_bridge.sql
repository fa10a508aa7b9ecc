WITH active AS (
    SELECT customer_id, product_category, year(date) * 4 + quarter(date) - 1 AS period,
        coalesce(sum(revenue), 0) AS revenue
    FROM posted_transactions WHERE customer_id <> 'ANONYMOUS' GROUP BY ALL
),
compared AS (
    SELECT customer_id, product_category, period + later AS period,
        sum(revenue) FILTER (later = 0) AS now, sum(revenue) FILTER (later = 1) AS before
    FROM active, (VALUES (0), (1)) AS steps (later)
    WHERE period + later <= (SELECT max(period) FROM active)
    GROUP BY 1, 2, 3
),
marked AS (SELECT *, period = min(period) OVER (PARTITION BY customer_id, product_category) AS is_first FROM compared)
SELECT product_category, period // 4 AS year, period % 4 + 1 AS quarter,
    coalesce(sum(before), 0) AS prior_revenue,
    coalesce(sum(now) FILTER (is_first), 0) AS new_revenue,
    coalesce(sum(now) FILTER (before IS NULL AND NOT is_first), 0) AS returning_revenue,
    coalesce(sum(now - before) FILTER (now > before), 0) AS expansion,
    coalesce(sum(before - now) FILTER (now < before), 0) AS contraction,
    coalesce(sum(before) FILTER (now IS NULL), 0) AS lost_revenue,
    coalesce(sum(now), 0) AS current_revenue,
    if(prior_revenue > 0, (current_revenue - new_revenue - returning_revenue) / prior_revenue, NULL)
        AS revenue_retention
FROM marked
GROUP BY product_category, period
