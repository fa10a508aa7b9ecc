${star_dim_customers}
