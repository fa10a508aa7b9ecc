${star_dim_date}
