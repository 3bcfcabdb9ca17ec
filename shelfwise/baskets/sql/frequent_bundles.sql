WITH baskets AS ${basket_sets}, twos AS (
    SELECT order_id, [one.product_id, other.product_id] AS bundle
    FROM baskets AS one
    JOIN baskets AS other USING (order_id)
    WHERE one.product_id < other.product_id
    QUALIFY count(*) OVER (PARTITION BY bundle) >= 10
), threes AS (
    SELECT order_id, list_append(bundle, product_id) AS bundle
    FROM twos
    JOIN baskets USING (order_id)
    WHERE product_id > bundle[2]
    QUALIFY count(*) OVER (PARTITION BY twos.bundle, product_id) >= 10
), fours AS (
    SELECT order_id, list_append(bundle, product_id) AS bundle
    FROM threes
    JOIN baskets USING (order_id)
    WHERE product_id > bundle[3]
)
SELECT
    bundle[1] AS product_1,
    bundle[2] AS product_2,
    bundle[3] AS product_3,
    bundle[4] AS product_4,
    len(bundle)::INT AS bundle_size,
    count(*) AS basket_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY bundle
HAVING basket_count >= 10
