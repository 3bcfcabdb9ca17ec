SELECT
    product_a AS product_id,
    (row_number() OVER (PARTITION BY product_a ORDER BY frequency DESC, product_b))::INT
        AS partner_rank,
    product_b AS partner_id,
    product_name AS partner_name,
    frequency
FROM ${line_pairs}
JOIN products ON products.product_id = product_b
QUALIFY partner_rank <= 5
