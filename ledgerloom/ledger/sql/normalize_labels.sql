FROM (SELECT line_no, column_name, label FROM (${raw_fields}))
PIVOT (max(label) FOR column_name IN (segment, product_category, country))
