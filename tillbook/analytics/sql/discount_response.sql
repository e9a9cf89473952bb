WITH points AS (
    SELECT category, (discount * 100)::HUGEINT AS x, quantity::HUGEINT AS y
    FROM fact_sales
    WHERE category IS NOT NULL AND quantity > 0 AND discount BETWEEN 0 AND 1
),
sums AS (
    SELECT category, count(*) AS orders, avg(x) AS mean_x, avg(y) AS mean_y,
           nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS xx,
           nullif(count(*) * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS yy,
           (count(*) * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy
    FROM points
    GROUP BY category
)
SELECT category, orders, mean_y - xy / xx * mean_x AS intercept, xy / xx * 100 AS slope,
       xy * xy / xx / yy AS r_squared
FROM sums
