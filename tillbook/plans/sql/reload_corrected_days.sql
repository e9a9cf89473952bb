WITH raw AS (SELECT * FROM resent_order_lines UNION ALL BY NAME SELECT * FROM raw_order_lines),
-- include reloaded_facts
SELECT order_date, region,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM reloaded
GROUP BY order_date, region
