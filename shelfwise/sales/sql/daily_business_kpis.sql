WITH terms AS (
    SELECT
        transaction_date::DATE AS report_date,
        upper(rtrim(transaction_type, ' ')) AS kind,
        quantity_change::BIGINT AS units,
        unit_price,
        unit_cost
    FROM inventory_ledger
    JOIN products USING (product_id)
), days AS (
    SELECT
        report_date,
        sum(if(kind = 'SALE', abs(units), 0)) AS sold,
        sum(if(kind = 'SALE', abs(units) * unit_price, 0)) AS takings,
        takings - sum(if(kind = 'SALE', abs(units) * unit_cost, 0)) AS profit,
        sum(if(kind = 'RETURN', units, 0)) AS returned
    FROM terms
    GROUP BY report_date
), weeks AS (
    SELECT *, sum(takings) OVER recent AS week_takings, count(takings) OVER recent AS week_days
    FROM days
    WINDOW recent AS (ORDER BY report_date NULLS FIRST ROWS 6 PRECEDING)
)
SELECT
    report_date,
    takings::DECIMAL(18, 2) AS revenue,
    profit::DECIMAL(18, 2) AS gross_profit,
    if(takings = 0, 0, $percent(profit, takings)) AS margin_percent,
    $ratio(week_takings, week_days) AS moving_avg_rev_7d,
    if(takings * week_days > week_takings, 'ABOVE TREND', 'BELOW TREND') AS trend_status,
    returned::BIGINT AS returned_items,
    if(sold = 0, 0, $percent(returned, sold)) AS return_rate_percent
FROM weeks
