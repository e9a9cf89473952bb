WITH raw AS (SELECT *, NULL::TIMESTAMP AS delivered_at FROM raw_order_lines),
-- include judged_lines
,
medians AS (
    SELECT product, date_trunc('month', ds) AS month, list_sort(list(unit_price))[(count(*) + 1) // 2] AS price
    FROM once
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY 1, 2
)
SELECT ds, order_id, o.product, quantity, price AS imputed_price,
       round_even((quantity * price) * (1 - coalesce(discount, 0)) * 100, 0) / 100 AS revenue
FROM once o LEFT JOIN medians m ON m.product = o.product AND m.month = date_trunc('month', ds)
WHERE quantity > 0 AND unit_price IS NULL
