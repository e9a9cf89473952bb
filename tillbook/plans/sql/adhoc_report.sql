WITH
-- include daily_rollup
,
products AS (
    SELECT product,
           count(*) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    GROUP BY product
),
sections AS (
    SELECT 'top_products' AS section, row_number() OVER (ORDER BY revenue DESC, product NULLS LAST) AS position,
           product AS label, revenue, units, NULL::BIGINT AS days
    FROM products
    UNION ALL
    SELECT 'trend', row_number() OVER (ORDER BY order_date), order_date::VARCHAR, sum(revenue), NULL, NULL
    FROM daily GROUP BY order_date
    UNION ALL
    SELECT 'total', 1,
           CASE WHEN sum(revenue) < 0 THEN '-' ELSE '' END
               || format('{:,}', trunc(abs(sum(revenue)))::BIGINT) || right(sum(revenue)::VARCHAR, 3),
           sum(revenue), NULL, count(DISTINCT order_date)
    FROM daily
)
SELECT section, position::INTEGER AS position, label, revenue::DECIMAL(22, 2) AS revenue, units, days
FROM sections
WHERE (section <> 'top_products' OR position <= 10) AND EXISTS (SELECT 1 FROM daily)
