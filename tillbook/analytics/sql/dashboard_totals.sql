SELECT ['mrc', 'mr', 'mc', 'm', 'rc', 'r', 'c', 'all'][grouping(month, region, category) + 1] AS level,
       month, region, category,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact_sales)
GROUP BY CUBE (month, region, category)
HAVING count(*) > 0
