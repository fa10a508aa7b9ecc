SELECT * FROM (${keyed_amounts})
WHERE line_no NOT IN (SELECT line_no FROM (${raw_fields}) WHERE is_amount AND text IS NOT NULL AND amount IS NULL)
