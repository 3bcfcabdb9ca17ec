SELECT *, if(daily_qty > moving_avg_7days, 'ABOVE TREND', 'BELOW TREND') AS status
FROM (
    SELECT
        *,
        (sum(daily_qty) OVER recent // count(daily_qty) OVER recent)::BIGINT AS moving_avg_7days
    FROM (
        SELECT transaction_date::DATE AS sale_date, abs(sum(quantity_change))::BIGINT AS daily_qty
        FROM inventory_ledger
        WHERE upper(rtrim(transaction_type, ' ')) = 'SALE'
        GROUP BY ALL
    )
    WINDOW recent AS (ORDER BY sale_date NULLS FIRST ROWS 6 PRECEDING)
)
