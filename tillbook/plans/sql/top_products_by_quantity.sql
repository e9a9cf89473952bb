SELECT product, coalesce(sum(quantity), 0)::BIGINT AS units
FROM fact_sales
WHERE product IS NOT NULL
GROUP BY product
ORDER BY units DESC, product
LIMIT 10
