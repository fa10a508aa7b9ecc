SELECT line_no, region, country, region || ', ' || country AS location FROM (${raw_without_tokens})
