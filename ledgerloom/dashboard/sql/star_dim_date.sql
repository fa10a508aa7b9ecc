SELECT DISTINCT date, day(date)::INTEGER AS day, month(date)::INTEGER AS month, year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter, strftime(date, '%Y-%m') AS month_year
FROM posted_transactions
