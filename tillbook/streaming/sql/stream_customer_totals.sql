SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT order_date) AS active_days,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM fact_sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
