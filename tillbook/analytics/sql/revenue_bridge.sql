WITH sold AS (
    SELECT category, CASE WHEN unit_price IS NOT NULL AND quantity > 0 THEN product END AS product,
           date_trunc('month', order_date)::DATE AS month, sum(quantity) AS units,
           sum(quantity * (unit_price * 100)::HUGEINT) AS gross, sum((revenue * 100)::HUGEINT) AS cents
    FROM fact_sales
    WHERE category IS NOT NULL AND revenue IS NOT NULL
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT category, month, product IS NOT NULL AS known, now.cents, now.gross, before.cents AS cents_before,
           before.cents * now.units // before.units AS scaled_cents,
           before.gross * now.units // before.units AS scaled_gross
    FROM sold now
    FULL JOIN (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM sold) before
         USING (category, product, month)
),
effects AS (
    SELECT category, month, sum(cents_before) AS previous_revenue, sum(scaled_cents - cents_before) AS volume,
           sum(gross - scaled_gross) AS price, sum((scaled_gross - scaled_cents) - (gross - cents)) AS discount,
           sum(cents) FILTER (known AND cents_before IS NULL) AS new_products,
           -sum(cents_before) FILTER (known AND cents IS NULL) AS lost_products,
           sum(coalesce(cents, 0) - coalesce(cents_before, 0)) FILTER (NOT known) AS unattributed,
           sum(cents) AS revenue
    FROM compared
    WHERE month > (SELECT min(month) FROM sold) AND month <= (SELECT max(month) FROM sold)
    GROUP BY category, month
)
SELECT category, month, (coalesce(COLUMNS(* EXCLUDE (category, month)), 0)::DECIMAL(24, 0) * 0.01)::DECIMAL(22, 2)
FROM effects
