SELECT
    *,
    $percent(revenue - prev_month_revenue, prev_month_revenue) AS mom_growth_percent,
    CASE sign(revenue - prev_month_revenue)
        WHEN 1 THEN 'GROWTH' WHEN -1 THEN 'DECLINE' ELSE 'STABLE'
    END AS trend
FROM (
    SELECT *, lag(revenue) OVER (ORDER BY period NULLS FIRST) AS prev_month_revenue
    FROM (
        SELECT
            strftime(transaction_date, '%Y-%m') AS period,
            abs(sum(units * unit_price))::DECIMAL(18, 2) AS revenue
        FROM ${priced_sales}
        GROUP BY ALL
    )
)
