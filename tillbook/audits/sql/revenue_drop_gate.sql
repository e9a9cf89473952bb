WITH
-- include calendar
,
days AS (
    SELECT c.order_date, count(f.order_date) AS orders, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM calendar c LEFT JOIN fact_sales f ON f.order_date = c.order_date
    GROUP BY c.order_date
)
SELECT *, lag(revenue) OVER (ORDER BY order_date) AS previous_revenue,
       CASE
           WHEN orders = 0 THEN 'empty'
           WHEN previous_revenue > 0 AND revenue * 2 < previous_revenue THEN 'dropped'
           ELSE 'ok'
       END AS status
FROM days
