WITH baskets AS ${basket_sets}, sizes AS (
    SELECT product_id, count(*) AS held, (SELECT count(DISTINCT order_id) FROM baskets) AS total
    FROM baskets
    GROUP BY product_id
)
SELECT
    product_a AS antecedent_id,
    product_b AS consequent_id,
    basket_count,
    basket_count / a.total AS support,
    basket_count / a.held AS confidence,
    confidence / (b.held / b.total) AS lift
FROM ${line_pairs}
JOIN sizes AS a ON a.product_id = product_a
JOIN sizes AS b ON b.product_id = product_b
WHERE basket_count >= 5
