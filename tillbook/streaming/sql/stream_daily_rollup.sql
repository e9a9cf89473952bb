WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
SELECT order_date, region, category,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM loadable
WHERE category IS NOT NULL
GROUP BY order_date, region, category
