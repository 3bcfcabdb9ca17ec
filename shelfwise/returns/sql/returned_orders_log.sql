SELECT order_id, order_date, 'RETURNED' AS order_status, * EXCLUDE (ledger_id, order_id, order_date)
FROM ${stream_returned_orders_log}
