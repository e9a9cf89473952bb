WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include reloaded_facts
SELECT * FROM reloaded
