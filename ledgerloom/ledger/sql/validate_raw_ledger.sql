SELECT line_no, column_name, raw_value,
    CASE
        WHEN is_amount AND text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
        WHEN column_name LIKE '%flag' AND text IS NULL THEN 'missing_flag'
        WHEN column_name LIKE '%flag' AND flag IS NULL THEN 'bad_flag'
        WHEN column_name = 'date' AND text IS NOT NULL AND day IS NULL THEN 'bad_date'
        WHEN column_name = 'orders_count' AND text IS NOT NULL AND whole_number IS NULL THEN 'bad_count'
    END AS problem,
    problem NOT IN ('bad_date', 'bad_count') AS fatal
FROM (${raw_fields})
WHERE problem IS NOT NULL
