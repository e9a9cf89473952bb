WITH gaps AS (
    SELECT rollup_table, order_date, sum(orders) AS orders, sum(units) AS units, sum(revenue) AS revenue
    FROM (
        SELECT 'agg_daily_sales' AS rollup_table, order_date, region, category, 1 AS orders, quantity AS units, revenue
        FROM fact_sales
        UNION ALL
        SELECT 'agg_daily_sales', order_date, region, category, -orders, -units, -revenue FROM agg_daily_sales
        UNION ALL
        SELECT 'total_daily_sales', order_date, region, NULL, 1, quantity, revenue FROM fact_sales
        UNION ALL
        SELECT 'total_daily_sales', order_date, region, NULL, -orders, -units, -revenue FROM total_daily_sales
    )
    GROUP BY rollup_table, order_date, region, category
)
SELECT rollup_table, order_date, count(*) AS wrong_groups, sum(orders)::BIGINT AS missing_orders,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS missing_revenue
FROM gaps
WHERE orders <> 0 OR units <> 0 OR revenue <> 0
GROUP BY rollup_table, order_date
