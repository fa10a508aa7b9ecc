SELECT line_no, replace(region, 'Westrn Cape', 'Western Cape') AS region FROM (${raw_without_tokens})
