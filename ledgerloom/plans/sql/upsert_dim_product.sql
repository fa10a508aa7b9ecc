WITH changes AS (${valid_product_changes})
SELECT * FROM (${products_after_changes})
