WITH RECURSIVE bookings AS (
    SELECT DISTINCT order_id, customer_id FROM fact_sales WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM bookings a JOIN bookings b USING (order_id)
),
accounts AS (
    SELECT customer_id, coalesce(sum(revenue), 0) AS revenue
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
reachable AS (
    SELECT customer_id, customer_id AS reached FROM accounts
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON reached = one
)
SELECT r.customer_id, min(reached) AS group_id, count(*) AS accounts, sum(revenue)::DECIMAL(22, 2) AS group_revenue
FROM reachable r JOIN accounts a ON a.customer_id = reached
GROUP BY r.customer_id
