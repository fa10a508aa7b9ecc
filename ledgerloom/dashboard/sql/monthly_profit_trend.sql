WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS month
    FROM posted_transactions
),
series AS (
    SELECT pairs.product_category, pairs.region, month,
        coalesce(sum(revenue), 0) AS revenue, coalesce(sum(revenue - cost), 0) AS profit
    FROM (
        SELECT product_category, region, unnest((SELECT list(month) FROM months)) AS month
        FROM (SELECT DISTINCT product_category, region FROM posted_transactions)
    ) AS pairs
    LEFT JOIN posted_transactions AS ledger ON date_trunc('month', date) = month
        AND ledger.product_category IS NOT DISTINCT FROM pairs.product_category
        AND ledger.region IS NOT DISTINCT FROM pairs.region
    GROUP BY 1, 2, 3
)
SELECT product_category, region, strftime(month, '%Y-%m') AS month_year, revenue, profit,
    sum(profit) OVER (PARTITION BY product_category, region, year(month) ORDER BY month) AS profit_ytd,
    if(row_number() OVER pair >= 3, avg(profit) OVER (pair ROWS 2 PRECEDING), NULL) AS profit_avg_3m,
    lag(profit, 12) OVER pair AS profit_prior_year,
    (profit - profit_prior_year) / nullif(abs(profit_prior_year), 0) AS profit_growth
FROM series
WINDOW pair AS (PARTITION BY product_category, region ORDER BY month)
