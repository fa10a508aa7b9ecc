${clean_transactions}
