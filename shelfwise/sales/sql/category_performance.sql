SELECT * EXCLUDE (category)
FROM ${category_sales}
WHERE category = 'ELECTRONICS'
ORDER BY total_revenue DESC NULLS LAST
