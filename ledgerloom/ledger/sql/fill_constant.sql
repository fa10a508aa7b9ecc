SELECT line_no, coalesce(customer_id, 'ANONYMOUS') AS customer_id FROM (${raw_without_tokens})
