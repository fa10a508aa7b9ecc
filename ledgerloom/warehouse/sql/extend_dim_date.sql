WITH days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT date FROM dim_date UNION ALL SELECT sale_date FROM sales_feed)
)
SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date, day(date)::INTEGER AS day,
    month(date)::INTEGER AS month_number, monthname(date) AS month_name, quarter(date)::INTEGER AS quarter,
    year(date)::INTEGER AS year, dayofweek(date)::INTEGER + 1 AS day_of_week, dayname(date) AS day_of_week_name,
    isodow(date) >= 6 AS is_weekend
FROM days ANTI JOIN dim_date USING (date)
