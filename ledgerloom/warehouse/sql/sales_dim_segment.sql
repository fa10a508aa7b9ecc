WITH dim_segment AS (FROM main.dim_segment LIMIT 0)
SELECT * FROM (${extend_dim_segment})
