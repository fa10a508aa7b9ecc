WITH dim_product AS (FROM main.dim_product LIMIT 0)
SELECT * FROM (${extend_dim_product})
