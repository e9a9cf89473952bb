WITH
-- include daily_rollup
,
points AS (
    SELECT 'trend' AS chart, row_number() OVER (ORDER BY order_date) AS position,
           order_date::VARCHAR AS label, sum(revenue) AS value
    FROM daily GROUP BY order_date
    UNION ALL
    SELECT 'region', row_number() OVER (ORDER BY sum(revenue), region), region, sum(revenue)
    FROM daily GROUP BY region
    UNION ALL
    SELECT 'category', row_number() OVER (ORDER BY sum(revenue), category), category, sum(revenue)
    FROM daily GROUP BY category
    UNION ALL
    SELECT 'top_products', row_number() OVER (ORDER BY coalesce(sum(quantity), 0) DESC, product), product,
           coalesce(sum(quantity), 0)::DECIMAL(22, 2)
    FROM fact_sales WHERE product IS NOT NULL GROUP BY product
)
SELECT chart, position::INTEGER AS position, label, value::DECIMAL(22, 2) AS value
FROM points
WHERE (chart <> 'top_products' OR position <= 10) AND EXISTS (SELECT 1 FROM daily)
