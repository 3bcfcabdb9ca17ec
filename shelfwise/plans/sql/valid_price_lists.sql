-- The price-list rows that may enter the catalogue, with their numbers converted.
WITH numbers AS (
    SELECT
        feed_id,
        count(problem) AS problems,
        max(number) FILTER (column_name = 'unit_cost') AS cost,
        max(number) FILTER (column_name = 'unit_price') AS price,
        max(number) FILTER (column_name = 'weight_kg') AS weight
    FROM ${typed_numbers}
    GROUP BY feed_id
)
SELECT
    received_at,
    feed_id,
    sku,
    product_name,
    brand_id,
    supplier_id,
    category,
    try_cast(cost AS DECIMAL(10, 2)) AS unit_cost,
    try_cast(price AS DECIMAL(10, 2)) AS unit_price,
    try_cast(weight AS DECIMAL(5, 2)) AS weight_kg,
    if(is_active_sent IS FALSE, true, is_active) AS is_active
FROM product_feed
LEFT JOIN numbers USING (feed_id)
WHERE sku IS NOT NULL
    AND (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM brands))
    AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM suppliers))
    AND (
        length(rtrim(sku, ' ')) > 30 OR length(rtrim(product_name, ' ')) > 100
        OR length(rtrim(category, ' ')) > 50 OR problems > 0 OR least(cost, price) < 0
    ) IS NOT TRUE
