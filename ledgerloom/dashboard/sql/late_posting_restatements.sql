WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY last_day(date)) AS month_rows,
        row_number() OVER (PARTITION BY last_day(date) ORDER BY line_no) AS arrival
    FROM posted_transactions
),
marked AS (SELECT *, arrival > greatest(quantile_disc(month_rows, 0.5) OVER () // 50, 1) AS under_way FROM counted)
SELECT strftime(date, '%Y-%m') AS month_year,
    count(*) FILTER (NOT is_late) AS rows_at_close, count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(revenue) FILTER (NOT is_late), 0) AS revenue_at_close,
    coalesce(sum(revenue) FILTER (is_late), 0) AS late_revenue,
    coalesce(sum(revenue - cost) FILTER (NOT is_late), 0) AS profit_at_close,
    coalesce(sum(revenue - cost) FILTER (is_late), 0) AS late_profit,
    late_revenue / nullif(abs(revenue_at_close), 0) AS revenue_restated_pct
FROM (
    SELECT *, coalesce(last_day(date) < max(date) FILTER (under_way) OVER (ORDER BY line_no), false) AS is_late FROM marked
)
GROUP BY 1
