WITH current_orders AS (
    FROM (FROM order_feed UNION ALL BY NAME FROM store_orders)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC NULLS LAST
    ) = 1
)
SELECT
    customer_id,
    count(*) AS frequency_orders,
    sum(total_amount)::DECIMAL(18, 2) AS monetary_total,
    max(order_date) AS last_order_date
FROM current_orders
SEMI JOIN customers USING (customer_id)
WHERE upper(rtrim(status, ' ')) <> 'CANCELLED'
GROUP BY customer_id
