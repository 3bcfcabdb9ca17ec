WITH repeated AS (
    SELECT
        min(ledger_id) AS first_ledger_id,
        warehouse_id,
        product_id,
        quantity_change,
        upper(rtrim(transaction_type, ' ')) AS transaction_type,
        transaction_date,
        reference_id,
        count(*) AS posting_count
    FROM inventory_ledger
    GROUP BY 2, 3, 4, 5, 6, 7
    HAVING posting_count > 1
), compared AS (
    SELECT
        r.*,
        count(order_item_id) AS line_count,
        count(order_item_id) FILTER (
            quantity IS NULL OR abs(quantity) = abs(quantity_change)
            OR transaction_type = 'RETURN' AND abs(quantity) > abs(quantity_change)
        ) AS explained
    FROM repeated r
    LEFT JOIN order_items i
        ON i.order_id = if(transaction_type IN ('SALE', 'RETURN'), reference_id, NULL)
        AND i.product_id = r.product_id
    GROUP BY ALL
)
SELECT
    * EXCLUDE (line_count, explained),
    posting_count - greatest(explained, 1) AS excess_count,
    CASE
        WHEN line_count > 0 THEN 'ORDER_LINES'
        WHEN transaction_date IS NOT NULL THEN 'SAME_INSTANT'
        ELSE 'UNVERIFIABLE'
    END AS evidence,
    excess_count * quantity_change AS excess_quantity
FROM compared
WHERE excess_count > 0
