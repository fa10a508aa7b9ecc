WITH lines AS (
    SELECT product_category, region, count(*) AS row_count,
        row_count >= 10 AND count(DISTINCT budget_amount) > 1 AND count(DISTINCT actual_amount) > 1 AS has_line,
        covar_pop(y, x) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept, corr(y, x) ** 2 AS r_squared
    FROM (
        SELECT *, ln(budget_amount) AS x, ln(actual_amount) AS y
        FROM posted_transactions WHERE budget_amount > 0 AND actual_amount > 0
    )
    GROUP BY 1, 2
)
SELECT product_category, region, row_count, if(has_line, slope, NULL) AS slope,
    if(has_line, intercept, NULL) AS intercept, if(has_line, r_squared, NULL) AS r_squared
FROM lines
