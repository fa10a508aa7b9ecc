SELECT strftime(date, '%Y-%m') AS month_year,
    if(product_category IN ('Insurance', 'Loans'), 'Risk Products', 'Transactional Products') AS product_type,
    region,
    coalesce(sum(budget_amount), 0) AS total_budget,
    coalesce(sum(actual_amount), 0) AS total_actual,
    if(total_budget = 0, 0, (total_actual - total_budget) / total_budget) AS budget_variance_pct
FROM posted_transactions
GROUP BY 1, 2, 3
