WITH fields AS (
    SELECT column_name, amount, coalesce(amount, fill_number) AS filled, is_kept
    FROM (${raw_fields})
    LEFT JOIN (SELECT DISTINCT line_no, is_kept FROM (${readable_fields})) USING (line_no)
    JOIN (${ledger_fill_values}) USING (column_name)
)
SELECT column_name,
    coalesce(sum(amount), 0) AS raw_total,
    coalesce(sum(amount) FILTER (is_kept IS NULL), 0) AS rejected_amount,
    coalesce(sum(filled) FILTER (is_kept IS NOT NULL AND amount IS NULL), 0) AS filled_amount,
    coalesce(sum(filled) FILTER (NOT is_kept), 0) AS dropped_amount,
    coalesce(sum(-2 * filled) FILTER (is_kept AND filled < 0 AND column_name <> 'claim_amount'), 0) AS sign_amount,
    coalesce(sum(if(column_name = 'claim_amount', filled, abs(filled))) FILTER (is_kept), 0) AS clean_total
FROM unnest(['budget_amount', 'actual_amount', 'cost', 'revenue', 'claim_amount']) AS amounts (column_name)
LEFT JOIN fields USING (column_name)
GROUP BY column_name
