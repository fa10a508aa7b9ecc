SELECT line_no, day AS date FROM (${raw_fields}) WHERE column_name = 'date'
