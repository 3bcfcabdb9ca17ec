-- Per product that has moved: its sales, net and by size, and its returns.
SELECT
    product_id,
    coalesce(sum(units) FILTER (kind = 'SALE'), 0) AS net_sold,
    coalesce(sum(abs(units)) FILTER (kind = 'SALE'), 0) AS sold,
    coalesce(sum(units) FILTER (kind = 'RETURN'), 0) AS returned
FROM (
    SELECT product_id, quantity_change::BIGINT AS units, upper(rtrim(transaction_type, ' ')) AS kind
    FROM inventory_ledger
)
GROUP BY ALL
