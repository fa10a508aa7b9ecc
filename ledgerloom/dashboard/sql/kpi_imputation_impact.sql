WITH slices AS (SELECT unnest(['filled', 'unfilled']) AS slice),
ledger AS (
    SELECT 'filled' AS slice, * FROM (${clean_transactions})
    UNION ALL
    SELECT 'unfilled', * FROM (WITH fills AS (FROM (${ledger_fill_values}) LIMIT 0) FROM (${ledger_after_fills}))
),
kpis AS (SELECT * REPLACE (total_customers::DOUBLE AS total_customers) FROM (${kpis_per_slice}))
SELECT kpi, max(value) FILTER (slice = 'filled') AS filled, max(value) FILTER (slice = 'unfilled') AS unfilled,
    filled - unfilled AS difference
FROM kpis UNPIVOT INCLUDE NULLS (value FOR kpi IN (COLUMNS(* EXCLUDE (slice))))
GROUP BY kpi
