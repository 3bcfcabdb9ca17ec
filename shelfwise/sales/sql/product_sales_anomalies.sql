WITH sales AS (
    SELECT product_id, transaction_date::DATE AS sale_date, abs(sum(quantity_change)) AS units
    FROM inventory_ledger
    WHERE upper(rtrim(transaction_type, ' ')) = 'SALE' AND product_id IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT product_id, DATE '2022-01-01' + unnest(range(730))::INT AS sale_date
    FROM (SELECT DISTINCT product_id FROM sales)
), days AS (
    SELECT
        product_id,
        sale_date,
        coalesce(units, 0)::BIGINT AS daily_qty,
        coalesce(sum(units) OVER week_before, 0)::BIGINT AS prior_7d_qty
    FROM calendar
    LEFT JOIN sales USING (product_id, sale_date)
    WINDOW week_before AS (
        PARTITION BY product_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    CASE
        WHEN daily_qty >= 5 AND 7 * daily_qty > 3 * prior_7d_qty THEN 'SPIKE'
        WHEN prior_7d_qty >= 35 AND prior_7d_qty > 21 * daily_qty THEN 'DROP'
    END AS anomaly
FROM days
WHERE sale_date >= DATE '2022-01-08' AND anomaly IS NOT NULL
