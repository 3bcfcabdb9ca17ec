-- The rows of the demand forecast, with everything but the forecast itself.
WITH days AS (
    SELECT category_code, transaction_date::DATE AS sale_date, coalesce(sum(abs(units)), 0) AS sold
    FROM ${priced_sales}
    GROUP BY ALL
)
SELECT
    category_code AS category,
    forecast_date,
    sum(if(sale_date = forecast_date, sold, 0))::BIGINT AS actual_units,
    sum(if(sale_date BETWEEN '2023-10-04' AND '2023-10-31', sold, 0)) / 28 AS baseline_units
FROM (SELECT *, DATE '2023-11-01' + unnest(range(28))::INT AS forecast_date FROM days)
GROUP BY category_code, forecast_date
HAVING min(sale_date) < DATE '2023-11-01'
