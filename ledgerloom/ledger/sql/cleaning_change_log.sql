SELECT * FROM (
    SELECT line_no, column_name, unnest([
        CASE WHEN is_amount AND amount IS NULL AND fill_number IS NOT NULL THEN 'fill_median' END,
        CASE WHEN column_name = 'date' AND day IS NULL AND fill_text IS NOT NULL THEN 'fill_latest' END,
        CASE WHEN column_name <> 'date' AND text IS NULL AND fill_text IS NOT NULL THEN 'fill_mode' END,
        CASE WHEN column_name = 'customer_id' AND text IS NULL THEN 'fill_anonymous' END,
        CASE WHEN label <> text THEN 'normalize_label' END,
        CASE WHEN column_name = 'region' AND contains(text, 'Westrn Cape') THEN 'fix_spelling' END,
        CASE WHEN is_amount AND column_name <> 'claim_amount' AND coalesce(amount, fill_number) < 0
            THEN 'make_absolute' END
    ]) AS rule, raw_value
    FROM (${readable_fields}) LEFT JOIN (${ledger_fill_values}) USING (column_name)
    WHERE is_kept
)
WHERE rule IS NOT NULL
