SELECT nullif(COLUMNS(* EXCLUDE (ds)), ''), ds FROM raw_order_lines
