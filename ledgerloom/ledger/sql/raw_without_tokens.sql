SELECT line_no, if(COLUMNS(* EXCLUDE (line_no)) IN (${missing_tokens}), NULL, COLUMNS(* EXCLUDE (line_no)))
FROM raw_transactions
