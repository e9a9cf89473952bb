WITH groups AS (
    SELECT 'daily' AS rollup_name, order_date, region, category, count(*) AS orders,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales WHERE region IS NULL OR category IS NULL GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT 'totals', order_date, region, NULL, count(*), coalesce(sum(revenue), 0)::DECIMAL(22, 2)
    FROM fact_sales WHERE region IS NULL GROUP BY 1, 2, 3
)
SELECT *, (SELECT count(*) FROM fact_sales f WHERE f.order_date = groups.order_date) AS blocked_orders
FROM groups
