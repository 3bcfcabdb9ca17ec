SELECT
    (SELECT product_name FROM products WHERE product_id = product_a) AS name_a,
    (SELECT product_name FROM products WHERE product_id = product_b) AS name_b,
    frequency
FROM ${line_pairs}
WHERE product_a < product_b
