SELECT
    customer_id,
    count(*) AS order_count,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    sum(total_amount)::DECIMAL(18, 2) AS total_amount
FROM store_orders
GROUP BY customer_id
