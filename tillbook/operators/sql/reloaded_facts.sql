-- The fact table after each day's last file that isn't refused has replaced that day.
-- include judged_lines
,
files AS (
    SELECT ds, delivered_at, coalesce(bool_or(reason IN ('undated', 'too_large')), false) AS refused
    FROM judged
    GROUP BY ALL
),
winners AS (
    SELECT ds, max(delivered_at) AS delivered_at FROM files WHERE NOT refused GROUP BY ds
),
reloaded AS (
    SELECT * EXCLUDE (loaded_at) FROM fact_sales WHERE order_date NOT IN (SELECT ds FROM winners)
    UNION ALL BY NAME
    SELECT l.* EXCLUDE (ds, delivered_at)
    FROM loadable l JOIN winners w ON l.ds = w.ds AND l.delivered_at IS NOT DISTINCT FROM w.delivered_at
)
