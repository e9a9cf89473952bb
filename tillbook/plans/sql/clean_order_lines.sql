WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
SELECT ds, order_id, order_date, customer_id, customer_name, coalesce(region, 'Unknown') AS region, category,
       product, quantity, unit_price, coalesce(discount, 0) AS discount, revenue
FROM once
WHERE unit_price IS NOT NULL AND quantity > 0
