WITH priced AS (
    SELECT product, order_date, unit_price FROM fact_sales WHERE product IS NOT NULL AND unit_price > 0
),
day_prices AS (
    SELECT * FROM priced
    GROUP BY product, order_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product, order_date ORDER BY count(*) DESC, unit_price) = 1
),
starts AS (
    SELECT * FROM day_prices
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY product ORDER BY order_date)
),
periods AS (
    SELECT product, order_date AS valid_from,
           lead(order_date) OVER (PARTITION BY product ORDER BY order_date) AS valid_to, unit_price
    FROM starts
)
SELECT periods.*, count(*) AS orders
FROM priced ASOF JOIN periods ON priced.product = periods.product AND priced.order_date >= periods.valid_from
GROUP BY ALL
