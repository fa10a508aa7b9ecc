WITH dim_date AS (FROM main.dim_date LIMIT 0)
SELECT * FROM (${extend_dim_date})
