WITH
-- include daily_rollup
SELECT category, sum(revenue)::DECIMAL(22, 2) AS revenue FROM daily GROUP BY category ORDER BY revenue, category
