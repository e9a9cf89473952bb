WITH whole_orders AS (
    SELECT date_trunc('month', min(order_date))::DATE AS month, count(*) AS lines,
           coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS value
    FROM fact_sales
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT month, count(*) AS orders, sum(lines)::BIGINT AS lines,
       list_sort(list(value))[(count(*) * 50 + 99) // 100] AS p50,
       list_sort(list(value))[(count(*) * 90 + 99) // 100] AS p90,
       list_sort(list(value))[(count(*) * 99 + 99) // 100] AS p99,
       count(*) FILTER (value > 1000) AS high_value
FROM whole_orders
GROUP BY month
