-- The orders that count as trade.
FROM store_orders
WHERE upper(rtrim(status, ' ')) <> 'CANCELLED'
