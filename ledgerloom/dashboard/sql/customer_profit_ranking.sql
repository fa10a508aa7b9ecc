SELECT *, row_number() OVER ranking AS position,
    sum(greatest(profit, 0)) OVER ranking / nullif(sum(greatest(profit, 0)) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer_id, count(*) AS transactions,
        coalesce(sum(revenue), 0) AS revenue, coalesce(sum(revenue - cost), 0) AS profit
    FROM posted_transactions WHERE customer_id <> 'ANONYMOUS' GROUP BY 1
)
WINDOW ranking AS (ORDER BY profit DESC, customer_id)
