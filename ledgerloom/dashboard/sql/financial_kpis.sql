WITH slices AS (SELECT 0 AS slice), ledger AS (SELECT 0 AS slice, * FROM posted_transactions)
SELECT * EXCLUDE (slice) FROM (${kpis_per_slice})
