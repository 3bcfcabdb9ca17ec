WITH RECURSIVE sizes AS (
    SELECT product_id, count(*) AS held FROM ${basket_sets} GROUP BY ALL
), links AS MATERIALIZED (
    SELECT product_a, product_b
    FROM ${line_pairs}
    JOIN sizes AS a ON a.product_id = product_a
    JOIN sizes AS b ON b.product_id = product_b
    WHERE basket_count >= 3 AND 20 * basket_count >= a.held + b.held - basket_count
), reach AS (
    SELECT product_id, product_id AS reached FROM products
    UNION
    SELECT product_id, product_b FROM reach JOIN links ON product_a = reached
)
SELECT
    product_id,
    min(reached) AS family_id,
    count(*) AS family_size,
    (SELECT count(*) FROM links WHERE product_a = product_id) AS link_count
FROM reach
GROUP BY product_id
