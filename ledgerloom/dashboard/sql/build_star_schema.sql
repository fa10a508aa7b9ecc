SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM posted_transactions
UNION ALL SELECT 'dim_customers', count(*) FROM (${star_dim_customers})
UNION ALL SELECT 'dim_date', count(*) FROM (${star_dim_date})
UNION ALL SELECT 'dim_products', count(*) FROM (${star_dim_products})
