WITH items AS (
    SELECT order_id, product, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT DISTINCT order_id, product FROM fact_sales WHERE order_id IS NOT NULL AND product IS NOT NULL)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.orders::DOUBLE * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 2
