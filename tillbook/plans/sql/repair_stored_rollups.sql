WITH lines AS (
    SELECT 'daily' AS rollup_name, order_date, region, category, quantity, revenue,
           region IS NULL OR category IS NULL AS has_null_key
    FROM fact_sales
    UNION ALL
    SELECT 'totals', order_date, region, NULL, quantity, revenue, region IS NULL FROM fact_sales
),
wanted AS (
    SELECT rollup_name, order_date, region, category, count(*) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM lines
    GROUP BY ALL
),
stored AS (
    SELECT rollup_name, order_date, region, category, coalesce(sum(orders), 0)::BIGINT AS orders,
           coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM (
        SELECT 'daily' AS rollup_name, order_date, region, category, orders, units, revenue FROM agg_daily_sales
        UNION ALL
        SELECT 'totals', order_date, region, NULL, orders, units, revenue FROM total_daily_sales
    )
    GROUP BY ALL
),
replaced AS (
    SELECT rollup_name, order_date FROM ((FROM wanted EXCEPT FROM stored) UNION ALL (FROM stored EXCEPT FROM wanted))
    EXCEPT
    SELECT rollup_name, order_date FROM lines WHERE has_null_key
)
SELECT *, true AS rewritten FROM wanted SEMI JOIN replaced USING (rollup_name, order_date)
UNION ALL
SELECT *, false FROM stored ANTI JOIN replaced USING (rollup_name, order_date)
