WITH raw AS (SELECT * FROM resent_order_lines UNION ALL BY NAME SELECT * FROM raw_order_lines),
-- include judged_lines
,
deliveries AS (
    SELECT ds, delivered_at, lag(delivered_at) OVER (PARTITION BY ds ORDER BY delivered_at) AS previous
    FROM (SELECT DISTINCT ds, delivered_at FROM resent_order_lines)
),
new AS (SELECT * FROM once WHERE delivered_at IS NOT NULL),
old AS (
    SELECT o.* REPLACE (d.delivered_at AS delivered_at)
    FROM once o JOIN deliveries d ON o.ds = d.ds AND o.delivered_at IS NOT DISTINCT FROM d.previous
)
SELECT ds, delivered_at,
       count(*) FILTER (old.as_sent IS NULL) AS added,
       count(*) FILTER (new.as_sent IS NULL) AS removed,
       count(*) FILTER (old.as_sent IS NOT NULL AND new.as_sent IS NOT NULL) AS unchanged,
       coalesce(sum(old.stored_revenue) FILTER (old.reason IS NULL), 0)::DECIMAL(22, 2) AS revenue_before,
       coalesce(sum(new.stored_revenue) FILTER (new.reason IS NULL), 0)::DECIMAL(22, 2) AS revenue_after
FROM new FULL JOIN old USING (ds, delivered_at, line)
GROUP BY ds, delivered_at
