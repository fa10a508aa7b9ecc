WITH joined AS (
    SELECT dimension.region, count(*) AS joined_rows, coalesce(sum(revenue), 0) AS joined_revenue
    FROM posted_transactions JOIN (${star_dim_customers}) AS dimension USING (customer_id)
    GROUP BY 1
),
own AS (SELECT region, count(*) AS own_rows, coalesce(sum(revenue), 0) AS own_revenue FROM posted_transactions GROUP BY 1)
SELECT own.*, joined_rows, joined_revenue, joined_rows / own_rows AS inflation
FROM own JOIN joined ON own.region IS NOT DISTINCT FROM joined.region
