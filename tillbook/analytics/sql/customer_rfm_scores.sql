WITH customers AS (
    SELECT customer_id, ((SELECT max(order_date) FROM fact_sales) - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_date) AS frequency, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
