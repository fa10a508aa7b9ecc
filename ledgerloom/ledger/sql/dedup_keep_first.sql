SELECT DISTINCT ON (transaction_id) * FROM (${raw_without_tokens}) ORDER BY line_no
