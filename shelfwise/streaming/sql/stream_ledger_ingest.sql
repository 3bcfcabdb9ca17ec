SELECT
    received_at::DATE AS received_date,
    count(*) - count(fault) AS landed_count,
    count(fault) AS quarantined_count,
    count(*) FILTER (fault IS NULL AND received_at > transaction_date + INTERVAL 24 HOUR)
        AS late_count,
    coalesce(sum(quantity_change) FILTER (fault IS NULL), 0)::BIGINT AS net_quantity
FROM ${ledger_delivery_faults}
GROUP BY received_date
