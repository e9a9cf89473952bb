WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include parsed_lines
,
cells AS (
    SELECT ds,
           unnest(['order_id', 'order_date', 'customer_id', 'customer_name', 'region', 'category', 'product',
                   'quantity', 'unit_price', 'discount']) AS field,
           unnest(fields) AS value,
           unnest([false, order_date IS NULL, customer_id IS NULL, false, false, false, false,
                   quantity IS NULL, unit_price IS NULL, discount IS NULL]) AS unread
    FROM parsed
)
SELECT ds, field, count(*) AS lines, count(*) - count(value) AS missing, count(value) FILTER (unread) AS unreadable,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY ds, field
