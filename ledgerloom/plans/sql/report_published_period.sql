WITH ${published_rows},
daily AS (
    SELECT date, count(*) AS row_count, count(DISTINCT product_key) AS products, sum(net_sales) AS net_sales,
        sum(profit) AS profit
    FROM published JOIN dim_date USING (date_key)
    GROUP BY date
),
period AS (SELECT unnest(generate_series(DATE '2020-10-01', DATE '2020-12-31', INTERVAL 1 DAY))::DATE AS date)
SELECT period.date, coalesce(own.row_count, 0) AS row_count, coalesce(own.products, 0) AS products,
    coalesce(own.net_sales, 0) AS net_sales, coalesce(own.profit, 0) AS profit,
    coalesce(sum(own.net_sales) OVER (ORDER BY period.date), 0) AS net_sales_to_date,
    coalesce(earlier.net_sales, 0) AS prior_net_sales
FROM period
LEFT JOIN daily AS own ON own.date = period.date
LEFT JOIN daily AS earlier ON earlier.date = period.date - 364
