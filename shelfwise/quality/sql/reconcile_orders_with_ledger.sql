WITH lines AS (
    SELECT order_id, product_id, sum(quantity) AS ordered FROM order_items GROUP BY ALL
), booked AS (
    SELECT
        reference_id AS order_id,
        product_id,
        -sum(quantity_change) FILTER (kind = 'SALE') AS sold,
        sum(quantity_change) FILTER (kind = 'RETURN') AS returned
    FROM (SELECT *, upper(rtrim(transaction_type, ' ')) AS kind FROM inventory_ledger)
    WHERE kind IN ('SALE', 'RETURN')
    GROUP BY ALL
)
SELECT
    order_id,
    product_id,
    if(upper(rtrim(status, ' ')) = 'CANCELLED', 0, coalesce(ordered, 0))::BIGINT AS ordered_units,
    coalesce(sold, 0)::BIGINT AS sold_units,
    coalesce(returned, 0)::BIGINT AS returned_units,
    CASE
        WHEN sold_units < ordered_units THEN 'UNDER_BOOKED'
        WHEN sold_units > ordered_units THEN 'OVER_BOOKED'
        WHEN returned_units > sold_units THEN 'OVER_RETURNED'
    END AS problem
FROM (FROM lines FULL JOIN booked USING (order_id, product_id))
JOIN store_orders USING (order_id)
WHERE product_id IS NOT NULL AND problem IS NOT NULL
