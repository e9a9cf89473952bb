WITH customers AS (
    SELECT customer_id, sum(revenue)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(revenue) > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS so_far,
           sum(revenue) OVER () AS everything
    FROM customers
    WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
)
SELECT customer_id, revenue, position, so_far / everything AS cumulative_share,
       CASE
           WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
           WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B'
           ELSE 'C'
       END AS tier
FROM ranked
