SELECT *, rank() OVER (PARTITION BY category ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM ${category_sales}
WHERE category IS NOT NULL
