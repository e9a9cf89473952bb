-- include parsed_lines
,
valued AS (
    SELECT *, round_even((quantity * unit_price) * (1 - coalesce(discount, 0)) * 100, 0) / 100 AS revenue
    FROM parsed
),
-- Casting through text rounds the shortest decimal form, halves away from zero.
stored AS (
    SELECT *,
           try_cast(try_cast(quantity::VARCHAR AS DECIMAL(18, 0)) AS INTEGER) AS stored_quantity,
           try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS stored_price,
           try_cast(coalesce(discount, 0)::VARCHAR AS DECIMAL(4, 2)) AS stored_discount,
           try_cast(revenue::VARCHAR AS DECIMAL(12, 2)) AS stored_revenue
    FROM valued
),
judged AS (
    SELECT *,
           CASE
               WHEN unit_price IS NULL THEN 'no_price'
               WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
               WHEN order_date IS NULL THEN 'undated'
               WHEN stored_quantity IS NULL OR stored_price IS NULL OR stored_discount IS NULL
                    OR stored_revenue IS NULL THEN 'too_large'
               WHEN order_date <> ds THEN 'other_day'
           END AS reason
    FROM stored
),
once AS (
    SELECT DISTINCT ON (ds, delivered_at, line) * FROM judged
),
loadable AS (
    SELECT ds, delivered_at, order_id, order_date, customer_id, customer_name,
           coalesce(region, 'Unknown') AS region, category, product, stored_quantity AS quantity,
           stored_price AS unit_price, stored_discount AS discount, stored_revenue AS revenue
    FROM once
    WHERE reason IS NULL
)
