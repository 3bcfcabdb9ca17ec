WITH changes AS (
    SELECT
        warehouse_id,
        product_id,
        greatest(transaction_date::DATE, DATE '2022-12-31') AS on_day,
        sum(units) AS change,
        sum(abs(units)) FILTER (is_sale) AS sold,
        bool_or(units > 0 AND is_sale IS NOT TRUE) AS had_delivery
    FROM ${located_movements}
    WHERE transaction_date < TIMESTAMP '2024-01-01' AND units IS NOT NULL AND is_active
    GROUP BY ALL
), calendar AS (
    SELECT *, DATE '2022-12-31' + unnest(range(366))::INT AS on_day
    FROM (SELECT DISTINCT warehouse_id, product_id FROM changes)
), days AS (
    SELECT
        *,
        sum(change) OVER (PARTITION BY warehouse_id, product_id ORDER BY on_day) AS balance,
        balance - coalesce(change, 0) > 0 OR had_delivery IS TRUE AS is_stocked
    FROM calendar
    LEFT JOIN changes USING (warehouse_id, product_id, on_day)
), positions AS (
    SELECT
        warehouse_id,
        product_id,
        count(*) FILTER (is_stocked) AS stocked_days,
        count(*) FILTER (NOT is_stocked) AS empty_days,
        coalesce(sum(sold) FILTER (is_stocked), 0)::BIGINT AS units_sold,
        coalesce(sum(sold) FILTER (NOT is_stocked), 0)::BIGINT AS sold_while_empty,
        min(balance) < 0 AS went_negative
    FROM days
    WHERE year(on_day) = 2023
    GROUP BY warehouse_id, product_id
), rates AS (
    SELECT
        *,
        greatest(sum(stocked_days) OVER product - stocked_days, 1) AS other_days,
        units_sold * other_days + 28 * (sum(units_sold) OVER product - units_sold) AS units,
        (stocked_days + 28) * other_days AS span,
        greatest(units * empty_days - sold_while_empty * span, 0) AS missed
    FROM positions
    WINDOW product AS (PARTITION BY product_id)
)
SELECT
    rates.* EXCLUDE (other_days, units, span, missed),
    units / span AS daily_rate,
    $ratio(missed, span) AS lost_units,
    $ratio(missed::BIGINT * unit_price, span) AS lost_revenue,
    stocked_days >= 28 AND NOT went_negative AS is_reliable
FROM rates
JOIN products USING (product_id)
WHERE empty_days > 0
