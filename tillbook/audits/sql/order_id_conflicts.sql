WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include parsed_lines
SELECT order_id, count(*) AS lines, count(DISTINCT ds) AS files, count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_date) AS dates, min(ds) AS first_ds, max(ds) AS last_ds
FROM parsed
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING files > 1 OR customers > 1 OR dates > 1
