SELECT DISTINCT * FROM product_changes
WHERE product_key IS NOT NULL AND length(product_name) <= 50 AND coalesce(length(product_category), 0) <= 50
