FROM (SELECT line_no, column_name, flag FROM (${raw_fields}))
PIVOT (max(flag) FOR column_name IN (claim_flag, churn_flag))
