WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
,
merged AS (
    SELECT line, order_date, stored_revenue AS revenue, min(ds) AS first_ds
    FROM judged
    WHERE reason IS NULL OR reason = 'other_day'
    GROUP BY ALL
)
SELECT order_date,
       count(*) FILTER (first_ds = order_date) AS on_time,
       count(*) FILTER (first_ds > order_date) AS late,
       count(*) FILTER (first_ds < order_date) AS early,
       sum(revenue)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(revenue) FILTER (first_ds > order_date), 0)::DECIMAL(22, 2) AS late_revenue
FROM merged
GROUP BY order_date
