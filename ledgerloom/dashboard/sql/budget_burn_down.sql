WITH running AS (
    SELECT year(date)::INTEGER AS year, *,
        coalesce(sum(actual_amount) OVER (slice ORDER BY date), 0) > coalesce(sum(budget_amount) OVER slice, 0) AS is_over
    FROM posted_transactions
    WINDOW slice AS (PARTITION BY year(date), region, product_category)
),
marked AS (
    SELECT *, min(date) FILTER (is_over) OVER (PARTITION BY year, region, product_category) AS exhausted_on FROM running
)
SELECT year, region, product_category,
    coalesce(sum(budget_amount), 0) AS annual_budget, coalesce(sum(actual_amount), 0) AS annual_actual, exhausted_on,
    if(exhausted_on IS NULL, NULL, coalesce(sum(actual_amount) FILTER (date > exhausted_on), 0)) AS spent_after
FROM marked
GROUP BY year, region, product_category, exhausted_on
