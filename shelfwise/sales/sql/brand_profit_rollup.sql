WITH terms AS (
    SELECT category_code, brand_id, abs(units) AS sold, unit_price, unit_cost
    FROM ${priced_sales}
    WHERE units IS NOT NULL AND unit_price IS NOT NULL AND unit_cost IS NOT NULL
), levels AS (
    SELECT 'BRAND' AS rollup_level, * FROM terms
    UNION ALL SELECT 'CATEGORY', * REPLACE (NULL AS brand_id) FROM terms
    UNION ALL SELECT 'TOTAL', * REPLACE (NULL AS category_code, NULL AS brand_id) FROM terms
)
SELECT *, $percent(profit, revenue) AS margin_percent
FROM (
    SELECT
        rollup_level,
        category_code AS category,
        brand_id,
        brand_name,
        sum(sold)::BIGINT AS units_sold,
        sum(sold * unit_price)::DECIMAL(18, 2) AS revenue,
        sum(sold * (unit_price - unit_cost))::DECIMAL(18, 2) AS profit
    FROM levels
    LEFT JOIN brands USING (brand_id)
    GROUP BY ALL
)
