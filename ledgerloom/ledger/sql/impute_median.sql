SELECT line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), median(COLUMNS(* EXCLUDE (line_no))) OVER ())
FROM (${keyed_amounts})
