SELECT line_no, abs(COLUMNS(* EXCLUDE (line_no, claim_amount))), claim_amount FROM (${keyed_amounts})
