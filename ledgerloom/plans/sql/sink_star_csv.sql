${build_star_schema}
