WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include reloaded_facts
,
days AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM raw
)
SELECT d.ds,
       CASE
           WHEN f.refused IS NULL THEN 'no_file'
           WHEN f.refused THEN 'refused'
           WHEN count(r.order_date) = 0 THEN 'empty'
           WHEN count(r.category) < count(r.order_date) THEN 'rollup_failed'
           ELSE 'ok'
       END AS status,
       count(r.order_date) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM days d LEFT JOIN files f ON f.ds = d.ds LEFT JOIN reloaded r ON r.order_date = d.ds
GROUP BY d.ds, f.refused
