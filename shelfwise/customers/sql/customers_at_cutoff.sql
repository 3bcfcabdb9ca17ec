-- The customers that the churn model scores, with everything but the probability.
WITH orders AS (
    SELECT *, order_date <= TIMESTAMP '2023-10-02 12:00:00' AS is_past
    FROM ${standing_orders}
    SEMI JOIN customers USING (customer_id)
    WHERE order_date <= TIMESTAMP '2023-12-31 12:00:00'
)
SELECT
    customer_id,
    count(*) FILTER (is_past) AS past_orders,
    (DATE '2023-10-02' - max(order_date::DATE) FILTER (is_past))::INT AS recency_days,
    bool_and(is_past) AS stayed_away
FROM orders
GROUP BY customer_id
HAVING past_orders > 0
