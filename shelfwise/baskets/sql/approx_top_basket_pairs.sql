SELECT product_a, product_b, frequency AS estimated_frequency
FROM ${line_pairs}
WHERE product_a < product_b
ORDER BY frequency DESC, product_a, product_b
LIMIT 100
