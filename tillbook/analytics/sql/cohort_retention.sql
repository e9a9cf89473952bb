WITH lines AS (
    SELECT customer_id, revenue, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort,
           date_diff('month', cohort, order_date) AS months_since
    FROM fact_sales
    WHERE customer_id IS NOT NULL
),
grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(order_date) FROM lines)))) AS months_since
    FROM lines
    GROUP BY cohort
)
SELECT cohort, months_since::INTEGER AS months_since, cohort_size, count(DISTINCT customer_id) AS active,
       coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue, active / cohort_size AS retention
FROM grid LEFT JOIN lines USING (cohort, months_since)
GROUP BY cohort, months_since, cohort_size
