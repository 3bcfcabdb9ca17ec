WITH members AS (
    SELECT
        customer_id,
        join_date,
        strftime(join_date, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM customers
), cells AS (
    SELECT
        cohort,
        (12 * (year(order_date) - year(join_date)) + month(order_date) - month(join_date))::INT
            AS months_since_join,
        cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        sum(total_amount)::DECIMAL(18, 2) AS spend
    FROM members
    JOIN ${standing_orders} USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (spend), $percent(active_customers, cohort_size) AS retention_percent, spend
FROM cells
WHERE months_since_join >= 0
