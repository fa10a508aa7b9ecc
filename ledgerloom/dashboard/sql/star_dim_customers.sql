SELECT DISTINCT customer_id, segment, region, country FROM posted_transactions
