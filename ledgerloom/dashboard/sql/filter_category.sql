SELECT * FROM (${star_fact_transactions}) WHERE product_category = 'Insurance'
