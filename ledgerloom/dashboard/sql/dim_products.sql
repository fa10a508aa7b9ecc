${star_dim_products}
