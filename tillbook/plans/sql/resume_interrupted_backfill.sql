WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include reloaded_facts
,
before AS (SELECT * EXCLUDE (loaded_at) FROM fact_sales),
changed AS (
    (SELECT * FROM before EXCEPT ALL SELECT * FROM reloaded)
    UNION ALL
    (SELECT * FROM reloaded EXCEPT ALL SELECT * FROM before)
)
SELECT ds,
       CASE
           WHEN refused THEN 'refused'
           WHEN ds NOT IN (SELECT order_date FROM changed) THEN 'complete'
           WHEN ds NOT IN (SELECT order_date FROM before) THEN 'missing'
           ELSE 'stale'
       END AS state,
       (SELECT count(*) FROM before WHERE order_date = ds) AS rows_before,
       (SELECT count(*) FROM reloaded WHERE order_date = ds) AS rows_after
FROM files
