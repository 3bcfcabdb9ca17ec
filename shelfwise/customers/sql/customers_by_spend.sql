FROM ${customer_rfm}
ORDER BY monetary_total DESC NULLS LAST
