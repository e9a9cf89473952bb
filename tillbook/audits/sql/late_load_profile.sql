SELECT date_trunc('month', order_date)::DATE AS month, (loaded_at::DATE - order_date)::INTEGER AS delay_days,
       count(*) AS orders, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue,
       sum(orders) OVER (PARTITION BY month ORDER BY delay_days) / sum(orders) OVER (PARTITION BY month)
           AS share_loaded
FROM fact_sales
WHERE loaded_at IS NOT NULL
GROUP BY 1, 2
