WITH calendar AS (
    SELECT warehouse_id, DATE '2022-01-01' + unnest(range(730))::INT AS report_date FROM warehouses
), terms AS (
    SELECT
        *,
        transaction_date::DATE AS report_date,
        if(upper(rtrim(transaction_type, ' ')) = 'SALE', abs(quantity_change::BIGINT), 0) AS sold,
        if(upper(rtrim(transaction_type, ' ')) = 'RETURN', quantity_change, 0) AS returned
    FROM inventory_ledger
    JOIN products USING (product_id)
), days AS (
    SELECT
        warehouse_id,
        report_date,
        coalesce(sum(sold), 0)::BIGINT AS sold_items,
        coalesce(sum(returned), 0)::BIGINT AS returned_items,
        coalesce(sum(sold * unit_price), 0)::DECIMAL(18, 2) AS revenue,
        coalesce(sum(sold * unit_cost), 0)::DECIMAL(18, 2) AS cogs
    FROM calendar
    LEFT JOIN terms USING (warehouse_id, report_date)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (week_revenue, week_days),
    (revenue - cogs)::DECIMAL(18, 2) AS gross_profit,
    $ratio(week_revenue, week_days) AS moving_avg_rev_7d
FROM (
    SELECT *, sum(revenue) OVER recent AS week_revenue, count(*) OVER recent AS week_days
    FROM days
    WINDOW recent AS (PARTITION BY warehouse_id ORDER BY report_date ROWS 6 PRECEDING)
)
