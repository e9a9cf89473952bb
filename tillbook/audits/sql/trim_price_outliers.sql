WITH RECURSIVE priced AS (
    SELECT product, (unit_price * 100)::HUGEINT AS cents FROM fact_sales WHERE product IS NOT NULL AND unit_price > 0
),
passes AS (
    SELECT product, 0 AS pass, count(*) AS n, sum(cents) AS s, sum(cents * cents) AS q,
           min(cents) AS low, max(cents) AS high
    FROM priced
    GROUP BY product
    UNION ALL
    SELECT product, pass + 1, count(*), sum(cents), sum(cents * cents), min(cents), max(cents)
    FROM passes JOIN priced USING (product)
    WHERE cents BETWEEN low AND high AND (n * cents - s) * (n * cents - s) <= 9 * (n * q - s * s)
    GROUP BY product, pass, n
    HAVING count(*) < n
)
SELECT product, n AS kept, max(n) OVER (PARTITION BY product) - n AS removed, pass AS rounds,
       (low * 0.01)::DECIMAL(10, 2) AS low, (high * 0.01)::DECIMAL(10, 2) AS high, s / n / 100 AS mean_price
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY product)
