-- For each two known products: the pairs of their lines, and the orders, that they share.
WITH lines AS (
    SELECT order_id, product_id FROM order_items SEMI JOIN products USING (product_id)
)
SELECT
    one.product_id AS product_a,
    other.product_id AS product_b,
    count(*) AS frequency,
    count(DISTINCT order_id) AS basket_count
FROM lines AS one
JOIN lines AS other USING (order_id)
WHERE product_a <> product_b
GROUP BY ALL
