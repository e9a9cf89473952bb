SELECT order_id, order_date, product, quantity, unit_price, discount, revenue,
       (quantity::DECIMAL(24, 0) * unit_price * (1 - discount))::DECIMAL(28, 4) AS expected,
       CASE WHEN expected IS NULL OR revenue IS NULL THEN 'incomplete' ELSE 'mismatch' END AS problem
FROM fact_sales
WHERE coalesce(abs(expected - revenue) > 0.01, true)
