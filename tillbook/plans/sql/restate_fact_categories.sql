WITH restated AS (
    SELECT order_date, quantity, revenue, f.region AS old_region, f.category AS old_category,
           coalesce(f.region, 'Unknown') AS region, coalesce(c.category, f.category, 'Unknown') AS category
    FROM fact_sales f LEFT JOIN product_catalog c USING (product)
)
SELECT order_date, region, category, count(*) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
       count(*) FILTER (region IS DISTINCT FROM old_region OR category IS DISTINCT FROM old_category) AS restated
FROM restated
GROUP BY order_date, region, category
