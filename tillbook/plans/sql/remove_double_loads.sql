SELECT * FROM fact_sales
QUALIFY rank() OVER (
    PARTITION BY order_id, order_date, customer_id, customer_name, region, category, product,
                 quantity, unit_price, discount, revenue
    ORDER BY loaded_at NULLS LAST
) = 1
