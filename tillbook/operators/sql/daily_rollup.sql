daily AS (
    SELECT order_date, region, category,
           count(*) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    WHERE order_date NOT IN (SELECT order_date FROM fact_sales WHERE region IS NULL OR category IS NULL)
    GROUP BY order_date, region, category
)
