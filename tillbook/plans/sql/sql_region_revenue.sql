SELECT region, sum(revenue)::DECIMAL(22, 2) AS revenue FROM fact_sales GROUP BY region
