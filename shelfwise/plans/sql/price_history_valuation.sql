WITH settings AS (
    SELECT product_id, NULL::TIMESTAMP AS valid_from, unit_price, unit_cost FROM products
    UNION ALL
    SELECT product_id, received_at, offer.unit_price, offer.unit_cost
    FROM ${valid_price_lists} offer
    JOIN products USING (sku)
    QUALIFY row_number() OVER (PARTITION BY product_id, received_at ORDER BY feed_id DESC) = 1
), changes AS (
    FROM settings
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY valid_from IS NULL
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER in_time
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER in_time
), periods AS (
    SELECT
        product_id,
        (row_number() OVER in_time)::INT AS period_number,
        valid_from,
        lead(valid_from) OVER in_time AS valid_to,
        unit_price,
        unit_cost
    FROM changes
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
), totals AS (
    SELECT
        periods.*,
        coalesce(sum(abs(quantity_change)) FILTER (
            upper(rtrim(transaction_type, ' ')) = 'SALE'
            AND (valid_from IS NULL OR transaction_date >= valid_from)
        ), 0)::BIGINT AS units_sold,
        coalesce(sum(quantity_change), 0)::BIGINT AS closing_stock
    FROM periods
    LEFT JOIN ${ledger_with_feed} movement
        ON movement.product_id = periods.product_id
        AND coalesce(transaction_date, '-infinity') < coalesce(valid_to, 'infinity')
    GROUP BY ALL
)
SELECT
    * EXCLUDE (closing_stock),
    (units_sold * unit_price)::DECIMAL(18, 2) AS revenue,
    (units_sold * unit_cost)::DECIMAL(18, 2) AS cogs,
    closing_stock,
    (closing_stock * unit_cost)::DECIMAL(18, 2) AS closing_value
FROM totals
