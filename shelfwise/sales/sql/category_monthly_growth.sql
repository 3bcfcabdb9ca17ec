WITH months AS (
    SELECT
        category_code AS category,
        date_trunc('month', transaction_date) AS first_day,
        abs(sum(units * unit_price))::DECIMAL(18, 2) AS revenue
    FROM ${priced_sales}
    WHERE transaction_date IS NOT NULL
    GROUP BY category_code, first_day
)
SELECT
    this.category,
    strftime(this.first_day, '%Y-%m') AS period,
    this.revenue,
    $percent(this.revenue - last_month.revenue, last_month.revenue) AS mom_growth_percent,
    $percent(this.revenue - last_year.revenue, last_year.revenue) AS yoy_growth_percent
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.category IS NOT DISTINCT FROM this.category
    AND last_month.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS last_year
    ON last_year.category IS NOT DISTINCT FROM this.category
    AND last_year.first_day = this.first_day - INTERVAL 12 MONTH
