WITH
-- include calendar
,
days AS (
    SELECT region, order_date, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM (
        SELECT region, unnest((SELECT list(order_date) FROM calendar)) AS order_date
        FROM (SELECT DISTINCT region FROM fact_sales WHERE region IS NOT NULL)
    )
    LEFT JOIN fact_sales USING (region, order_date)
    GROUP BY region, order_date
)
SELECT *,
       avg(revenue) OVER (PARTITION BY region ORDER BY order_date ROWS 6 PRECEDING) AS average_7d,
       sum(revenue) OVER (PARTITION BY region, date_trunc('month', order_date) ORDER BY order_date)::DECIMAL(22, 2)
           AS month_to_date
FROM days
