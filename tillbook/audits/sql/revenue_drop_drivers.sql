WITH days AS (
    SELECT order_date, coalesce(sum(revenue), 0) AS revenue FROM fact_sales GROUP BY order_date
),
dropped AS (
    SELECT today.order_date
    FROM days today JOIN days yesterday ON yesterday.order_date = today.order_date - 1
    WHERE yesterday.revenue > 0 AND today.revenue * 2 < yesterday.revenue
),
pairs AS (
    SELECT d.order_date, region, category,
           coalesce(sum(revenue) FILTER (f.order_date = d.order_date), 0)::DECIMAL(22, 2) AS revenue,
           coalesce(sum(revenue) FILTER (f.order_date < d.order_date), 0)::DECIMAL(22, 2) AS previous_revenue
    FROM dropped d JOIN fact_sales f ON f.order_date BETWEEN d.order_date - 1 AND d.order_date
    GROUP BY 1, 2, 3
)
SELECT order_date,
       row_number() OVER (
           PARTITION BY order_date ORDER BY revenue - previous_revenue, region NULLS LAST, category NULLS LAST
       )::INTEGER AS position,
       region, category, revenue, previous_revenue, (revenue - previous_revenue)::DECIMAL(22, 2) AS change
FROM pairs
WHERE revenue < previous_revenue
QUALIFY position <= 5
