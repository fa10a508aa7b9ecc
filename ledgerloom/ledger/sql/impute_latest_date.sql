SELECT line_no, coalesce(date, max(date) OVER ()) AS date FROM (${parse_dates})
