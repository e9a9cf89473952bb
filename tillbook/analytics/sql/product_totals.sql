WITH products AS (
    SELECT product,
           count(*) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    GROUP BY product
)
SELECT *,
       row_number() OVER (ORDER BY revenue DESC, product NULLS LAST)::INTEGER AS revenue_rank,
       CASE WHEN product IS NOT NULL THEN row_number() OVER (ORDER BY product IS NULL, units DESC, product) END::INTEGER
           AS units_rank
FROM products
