WITH calendar AS (
    SELECT product_id, DATE '2023-01-02' + 7 * unnest(range(52))::INT AS monday FROM products
), weeks AS (
    SELECT product_id, monday, coalesce(sum(abs(units)), 0) AS sold
    FROM calendar
    LEFT JOIN (SELECT *, date_trunc('week', transaction_date)::DATE AS monday FROM ${priced_sales})
        USING (product_id, monday)
    GROUP BY ALL
)
SELECT
    product_id,
    sum(sold)::BIGINT AS units_sold,
    stddev_pop(sold) / avg(sold) AS variation,
    CASE
        WHEN round(variation, 12) <= 0.5 THEN 'X' WHEN round(variation, 12) <= 1 THEN 'Y' ELSE 'Z'
    END AS xyz_class
FROM weeks
GROUP BY product_id
HAVING units_sold > 0
