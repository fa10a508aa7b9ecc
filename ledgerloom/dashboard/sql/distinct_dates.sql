SELECT DISTINCT date FROM posted_transactions
