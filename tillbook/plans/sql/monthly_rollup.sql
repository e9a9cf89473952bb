SELECT date_trunc('month', order_date)::DATE AS month, region, category,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
       count(DISTINCT order_date) AS days
FROM fact_sales
GROUP BY 1, 2, 3
