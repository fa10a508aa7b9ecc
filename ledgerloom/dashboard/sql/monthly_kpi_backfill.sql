WITH ledger AS (SELECT strftime(date, '%Y-%m') AS slice, * FROM posted_transactions),
slices AS (SELECT DISTINCT slice FROM ledger)
SELECT * RENAME (slice AS month_year) FROM (${kpis_per_slice})
