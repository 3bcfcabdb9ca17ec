WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, basket_count / sum(basket_count) OVER (PARTITION BY product_a) AS share
    FROM ${line_pairs}
), nodes AS MATERIALIZED (
    SELECT
        product_a AS product_id,
        count(*) AS partner_count,
        sum(basket_count)::BIGINT AS total_weight
    FROM edges
    GROUP BY ALL
), scores AS (
    SELECT 0 AS step, product_id, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * share)
    FROM scores
    JOIN edges ON product_a = product_id
    WHERE step < 10
    GROUP BY step, product_b
)
SELECT nodes.*, score
FROM nodes
JOIN scores USING (product_id)
WHERE step = 10
