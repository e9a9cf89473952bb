SELECT product, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
FROM fact_sales
GROUP BY product
ORDER BY 2 DESC, product NULLS LAST
LIMIT 10
