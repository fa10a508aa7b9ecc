WITH valid AS (${valid_product_changes}),
changes AS (
    SELECT * FROM valid AS later
    WHERE NOT EXISTS (
        FROM valid WHERE product_key = later.product_key AND change_id < later.change_id AND changed_at > later.changed_at
    )
)
SELECT * FROM (${products_after_changes})
