WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month, region, product,
           count(*) AS orders,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    WHERE region IS NOT NULL AND product IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT month, region,
       row_number() OVER (PARTITION BY month, region ORDER BY revenue DESC, product)::INTEGER AS position,
       product, units, revenue,
       CASE WHEN sum(revenue) OVER market > 0 THEN revenue / sum(revenue) OVER market END AS share
FROM sales
WINDOW market AS (PARTITION BY month, region)
QUALIFY position <= 10
