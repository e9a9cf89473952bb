WITH windows AS (
    SELECT order_date + shift::INTEGER AS window_end, product, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM (SELECT *, unnest(range(7)) AS shift FROM fact_sales)
    WHERE product IS NOT NULL
    GROUP BY 1, 2
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY units DESC, product)::INTEGER AS position,
       product, units
FROM windows
QUALIFY position <= 10
