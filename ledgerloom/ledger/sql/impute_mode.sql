WITH counted AS (
    SELECT line_no, column_name, label, count(label) OVER (PARTITION BY column_name, label) AS n FROM (${raw_fields})
)
FROM (
    SELECT line_no, column_name,
        coalesce(label, first(label) OVER (PARTITION BY column_name ORDER BY n DESC, label)) AS label
    FROM counted
)
PIVOT (max(label) FOR column_name IN (segment, product_category, country))
