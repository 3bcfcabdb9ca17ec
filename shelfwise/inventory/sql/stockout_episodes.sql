WITH replayed AS (
    SELECT
        *,
        sum(quantity_change) OVER booked AS balance,
        row_number() OVER booked AS step,
        lead(transaction_date) OVER booked AS next_time
    FROM inventory_ledger
    WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
        AND quantity_change IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW booked AS (PARTITION BY warehouse_id, product_id ORDER BY transaction_date, ledger_id)
), sold_out AS (
    SELECT *, step - row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY step) AS run
    FROM replayed
    WHERE balance <= 0
)
SELECT
    warehouse_id,
    product_id,
    first(ledger_id ORDER BY step) AS start_ledger_id,
    min(transaction_date) AS started_at,
    last(next_time ORDER BY step) AS ended_at,
    count(*) AS movement_count,
    min(balance)::BIGINT AS lowest_balance
FROM sold_out
GROUP BY warehouse_id, product_id, run
