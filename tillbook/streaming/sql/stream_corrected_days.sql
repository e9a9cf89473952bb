WITH raw AS (SELECT * FROM resent_order_lines),
-- include judged_lines
,
newest AS (
    SELECT ds, max(delivered_at) AS delivered_at, count(DISTINCT delivered_at) AS deliveries FROM raw GROUP BY ds
)
SELECT ds, delivered_at, deliveries, count(order_date) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM newest LEFT JOIN loadable USING (ds, delivered_at)
GROUP BY ds, delivered_at, deliveries
