WITH
-- include daily_rollup
SELECT order_date, sum(revenue)::DECIMAL(22, 2) AS revenue FROM daily GROUP BY order_date ORDER BY order_date
