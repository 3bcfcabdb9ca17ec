WITH RECURSIVE transfers AS (
    SELECT
        ledger_id,
        product_id,
        warehouse_id,
        transaction_date AS moved_at,
        abs(quantity_change::BIGINT) AS quantity,
        upper(rtrim(transaction_type, ' ')) = 'TRANSFER_OUT' AS is_out,
        (product_id IS NOT NULL AND moved_at IS NOT NULL AND quantity > 0) IS TRUE AS is_verifiable,
        row_number() OVER (
            PARTITION BY product_id, quantity, is_out, is_verifiable ORDER BY moved_at, ledger_id
        ) AS turn
    FROM inventory_ledger
    WHERE upper(rtrim(transaction_type, ' ')) IN ('TRANSFER_OUT', 'TRANSFER_IN')
        AND (transaction_date > TIMESTAMP '2023-12-31 12:00:00') IS NOT TRUE
), served(product_id, quantity, turn, last_taken, taken) AS (
    SELECT DISTINCT product_id, quantity, 0::BIGINT, 0::BIGINT, NULL::BIGINT FROM transfers
    UNION ALL
    SELECT i.product_id, i.quantity, i.turn, coalesce(min(o.turn), last_taken), min(o.turn)
    FROM served s
    JOIN transfers i ON (i.product_id, i.quantity, i.turn) = (s.product_id, s.quantity, s.turn + 1)
    LEFT JOIN (FROM transfers WHERE is_out AND is_verifiable) o
        ON o.product_id = s.product_id AND o.quantity = s.quantity AND o.turn > last_taken
        AND o.moved_at BETWEEN i.moved_at - INTERVAL 72 HOURS AND i.moved_at
    WHERE i.is_verifiable AND NOT i.is_out
    GROUP BY i.product_id, i.quantity, i.turn, last_taken
), arrivals AS (
    SELECT transfers.*, if(is_verifiable, taken, NULL) AS taken
    FROM transfers
    LEFT JOIN served USING (product_id, quantity, turn)
    WHERE NOT is_out
)
SELECT
    o.ledger_id AS out_ledger_id,
    i.ledger_id AS in_ledger_id,
    coalesce(o.product_id, i.product_id) AS product_id,
    o.warehouse_id AS from_warehouse_id,
    i.warehouse_id AS to_warehouse_id,
    o.moved_at AS sent_at,
    i.moved_at AS arrived_at,
    coalesce(o.quantity, i.quantity) AS quantity,
    (coalesce(o.quantity, i.quantity) * unit_cost)::DECIMAL(18, 2) AS cost_value,
    CASE
        WHEN NOT coalesce(o.is_verifiable, i.is_verifiable) THEN 'UNVERIFIABLE'
        WHEN o.ledger_id IS NULL THEN 'UNEXPECTED'
        WHEN i.ledger_id IS NOT NULL THEN 'MATCHED'
        WHEN o.moved_at < TIMESTAMP '2023-12-28 12:00:00' THEN 'LOST'
        ELSE 'IN_TRANSIT'
    END AS status
FROM (FROM transfers WHERE is_out) o
FULL JOIN arrivals i
    ON o.product_id = i.product_id AND o.quantity = i.quantity
    AND if(o.is_verifiable, o.turn, NULL) = i.taken
LEFT JOIN products p ON p.product_id = coalesce(o.product_id, i.product_id)
