WITH ledger AS (SELECT strftime(date, '%Y-%m') AS month_year, * FROM posted_transactions)
SELECT DISTINCT month_year, region, product_category,
    coalesce(sum(claim_amount) FILTER (product_category = 'Insurance') OVER slice, 0) AS insurance_claims,
    coalesce(sum(revenue) FILTER (product_category = 'Insurance') OVER slice, 0) AS insurance_revenue,
    if(insurance_revenue = 0, 0, insurance_claims / insurance_revenue) AS loss_ratio
FROM ledger
WINDOW slice AS (PARTITION BY month_year, region)
