FROM ${dead_stock_alerts}
ORDER BY frozen_cash_value DESC NULLS LAST
