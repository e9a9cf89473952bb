WITH lines AS (
    SELECT o_orderdate::DATE AS order_date, coalesce(r_name, 'Unknown') AS region, p_type AS category,
           l_quantity AS q, p_retailprice AS p, CASE WHEN isfinite(l_discount) THEN l_discount ELSE 0 END AS d
    FROM (SELECT DISTINCT * FROM lineitem)
    JOIN orders ON l_orderkey = o_orderkey
    JOIN part ON l_partkey = p_partkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL AND p_type IS NOT NULL
          AND isfinite(p_retailprice) AND isfinite(l_quantity) AND l_quantity > 0
),
stored AS (
    SELECT order_date, region, category,
           try_cast(try_cast(q::VARCHAR AS DECIMAL(18, 0)) AS INTEGER) AS quantity,
           try_cast(p::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
           try_cast(d::VARCHAR AS DECIMAL(4, 2)) AS discount,
           try_cast((round_even((q * p) * (1 - d) * 100, 0) / 100)::VARCHAR AS DECIMAL(12, 2)) AS revenue
    FROM lines
)
SELECT order_date, region, category,
       count(*) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue
FROM stored
WHERE stored.quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL AND stored.revenue IS NOT NULL
GROUP BY order_date, region, category
