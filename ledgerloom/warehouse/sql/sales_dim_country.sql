WITH dim_country AS (FROM main.dim_country LIMIT 0)
SELECT * FROM (${extend_dim_country})
