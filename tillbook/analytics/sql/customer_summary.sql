WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, region) AS region_lines,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM fact_sales
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       first(customer_name ORDER BY order_date DESC, customer_name) FILTER (customer_name IS NOT NULL)
           AS customer_name,
       first(region ORDER BY region_lines DESC, region) FILTER (region <> 'Unknown') AS region,
       min(order_date) AS first_date, max(order_date) AS last_date, count(DISTINCT order_date) AS active_days,
       nullif(max(gap), 0)::INTEGER AS longest_gap,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM lines
GROUP BY customer_id
