WITH slices AS (SELECT 0 AS slice),
ledger AS (
    SELECT 0 AS slice, * REPLACE (
        if(segment IN (${missing_tokens}), NULL, segment) AS segment,
        if(product_category IN (${missing_tokens}), NULL, product_category) AS product_category,
        if(country IN (${missing_tokens}), NULL, country) AS country
    )
    FROM (${clean_transactions})
)
SELECT * EXCLUDE (slice) FROM (${kpis_per_slice})
