SELECT DISTINCT product_category,
    if(product_category IN ('Insurance', 'Loans'), 'Risk Products', 'Transactional Products') AS product_type
FROM posted_transactions
