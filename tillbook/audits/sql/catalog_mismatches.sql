SELECT CASE WHEN c.product IS NULL THEN 'unlisted' ELSE 'misfiled' END AS problem,
       f.product, f.category, c.category AS listed_category, count(*) AS orders,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM fact_sales f LEFT JOIN product_catalog c ON c.product = f.product
WHERE f.product IS NOT NULL AND (c.product IS NULL OR f.category IS DISTINCT FROM c.category)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'unsold', product, NULL, category, 0, 0
FROM product_catalog ANTI JOIN fact_sales USING (product)
