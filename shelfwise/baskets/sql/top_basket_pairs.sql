FROM ${basket_affinity}
ORDER BY frequency DESC, name_a NULLS FIRST, name_b NULLS FIRST
LIMIT 10
