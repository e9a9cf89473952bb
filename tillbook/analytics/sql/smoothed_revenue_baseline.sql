WITH RECURSIVE days AS MATERIALIZED (
    SELECT region, order_date, sum(revenue)::DECIMAL(22, 2) AS revenue,
           row_number() OVER (PARTITION BY region ORDER BY order_date) AS step
    FROM fact_sales
    WHERE region IS NOT NULL
    GROUP BY region, order_date
    HAVING sum(revenue) > 0
),
levels AS (
    SELECT *, NULL::DOUBLE AS baseline, revenue::DOUBLE AS level FROM days WHERE step = 1
    UNION ALL
    SELECT d.*, level, 0.8 * level + 0.2 * least(greatest(d.revenue::DOUBLE, level / 2), level * 2)
    FROM levels l JOIN days d ON d.region = l.region AND d.step = l.step + 1
)
SELECT region, order_date, revenue, baseline, revenue / baseline AS ratio FROM levels
