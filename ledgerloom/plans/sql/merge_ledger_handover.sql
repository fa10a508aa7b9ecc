WITH history AS (
    SELECT DISTINCT ON (transaction_id) * FROM (
        SELECT true AS is_posted, * FROM posted_transactions
        UNION ALL BY NAME SELECT false AS is_posted, * FROM (${clean_transactions})
    )
    ORDER BY is_posted DESC, line_no
)
SELECT strftime(date, '%Y-%m') AS month_year,
    count(*) FILTER (is_posted) AS kept_rows, count(*) FILTER (NOT is_posted) AS inserted_rows,
    coalesce(sum(revenue), 0) AS revenue, coalesce(sum(actual_amount), 0) AS actual_amount
FROM history
GROUP BY 1
