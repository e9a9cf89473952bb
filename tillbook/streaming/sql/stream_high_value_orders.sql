SELECT order_id, min(order_date) AS order_date, count(*) AS lines, sum(revenue)::DECIMAL(22, 2) AS revenue
FROM fact_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING sum(revenue) > 1000
