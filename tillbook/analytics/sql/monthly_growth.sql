WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
    FROM fact_sales
    WHERE category IS NOT NULL
    GROUP BY 1, 2
)
SELECT now.*, m.revenue AS previous_month, y.revenue AS previous_year,
       CASE WHEN m.revenue > 0 THEN (now.revenue - m.revenue) / m.revenue END AS month_growth,
       CASE WHEN y.revenue > 0 THEN (now.revenue - y.revenue) / y.revenue END AS year_growth
FROM months now
LEFT JOIN months m ON m.category = now.category AND m.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category = now.category AND y.month = now.month - INTERVAL 12 MONTH
