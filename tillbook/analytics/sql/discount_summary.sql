SELECT category, discount, count(*) AS orders, sum(quantity)::BIGINT AS units,
       sum(quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(32, 2) AS gross,
       sum(revenue)::DECIMAL(22, 2) AS revenue,
       (gross - sum(revenue))::DECIMAL(32, 2) AS given_away,
       units / orders AS units_per_order
FROM fact_sales
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND fact_sales.revenue IS NOT NULL
GROUP BY category, discount
