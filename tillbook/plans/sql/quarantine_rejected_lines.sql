WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
SELECT as_sent.* EXCLUDE (delivered_at), reason FROM judged WHERE reason IS NOT NULL
