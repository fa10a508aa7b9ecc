-- The product dimension after the edits in a table `changes`.
WITH steps AS (
    SELECT *, row_number() OVER timeline AS step,
        [product_name, product_category] IS DISTINCT FROM lag([product_name, product_category]) OVER timeline AS is_real
    FROM (SELECT * FROM dim_product UNION ALL BY NAME SELECT * FROM changes)
    WINDOW timeline AS (PARTITION BY product_key ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT product_key,
    last(product_name ORDER BY step) AS product_name,
    last(product_category ORDER BY step) AS product_category,
    first(coalesce(created_date, changed_at) ORDER BY step) AS created_date,
    last(coalesce(modified_date, changed_at) ORDER BY step) FILTER (is_real) AS modified_date
FROM steps
GROUP BY product_key
