FROM ${dead_stock_alerts}
