WITH
-- include daily_rollup
SELECT region, sum(revenue)::DECIMAL(22, 2) AS revenue FROM daily GROUP BY region ORDER BY revenue, region
