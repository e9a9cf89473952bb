WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include parsed_lines
,
defects AS (
    SELECT ds,
           unnest(['region', 'quantity', 'unit_price', 'order_date']) AS defect,
           unnest([10, 20, 6, 0]) AS percent,
           unnest([region IS NULL, coalesce(quantity, 0) <= 0, unit_price IS NULL, order_date IS NULL]) AS found
    FROM parsed
)
SELECT ds, defect, count(*) AS lines, count(*) FILTER (found) AS defective, defective * 100 > lines * percent AS alert
FROM defects
GROUP BY ds, defect, percent
