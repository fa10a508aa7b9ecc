WITH fields AS (${readable_fields}),
label_counts AS (
    SELECT column_name, label, count(*) AS n FROM fields
    WHERE column_name IN ('segment', 'product_category', 'country') GROUP BY ALL
),
fills (column_name, fill_number, fill_text, value_count, row_count) AS (
    SELECT column_name, median(amount), NULL, count(amount), count(*) FROM fields WHERE is_amount GROUP BY 1
    UNION ALL
    SELECT column_name, NULL, max(day)::VARCHAR, count(day), count(*) FROM fields WHERE column_name = 'date' GROUP BY 1
    UNION ALL
    SELECT column_name, NULL, first(label ORDER BY n DESC, label) FILTER (label IS NOT NULL),
        coalesce(sum(n) FILTER (label IS NOT NULL), 0), sum(n)
    FROM label_counts GROUP BY 1
)
SELECT column_name, fill_number, fill_text,
    coalesce(value_count, 0)::BIGINT AS value_count, coalesce(row_count - value_count, 0)::BIGINT AS missing_count
FROM unnest([
    'budget_amount', 'actual_amount', 'cost', 'revenue', 'claim_amount', 'date', 'segment', 'product_category', 'country'
]) AS filled (column_name)
LEFT JOIN fills USING (column_name)
