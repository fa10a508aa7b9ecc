SELECT * EXCLUDE (profit, variance, variance_pct) FROM (${star_fact_transactions})
