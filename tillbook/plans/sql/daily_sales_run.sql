WITH raw AS (
    SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines WHERE ds = (SELECT min(ds) FROM raw_order_lines)
),
-- include reloaded_facts
,
rolled_up AS (
    SELECT * FROM loadable
    WHERE ds IN (SELECT ds FROM winners) AND NOT EXISTS (SELECT 1 FROM loadable WHERE category IS NULL)
),
sources AS (
    SELECT 'fact' AS source, order_date, NULL AS region, NULL AS category, quantity, revenue FROM reloaded
    UNION ALL
    SELECT 'total', order_date, region, NULL, quantity, revenue FROM rolled_up
    UNION ALL
    SELECT 'daily', order_date, region, category, quantity, revenue FROM rolled_up
)
SELECT source, order_date, region, category,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM sources
GROUP BY source, order_date, region, category
