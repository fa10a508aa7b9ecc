SELECT DISTINCT product_category FROM posted_transactions
