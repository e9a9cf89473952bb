WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include parsed_lines
SELECT DISTINCT ON (line)
       order_id, date_text AS order_date, customer_text AS customer_id, customer_name, region, category, product,
       quantity, unit_price, discount
FROM parsed
WHERE unit_price IS NOT NULL AND quantity > 0
