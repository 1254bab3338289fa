-- Three categories with the most distinct products.
SELECT category, COUNT(DISTINCT product_id) AS product_count FROM products
GROUP BY category ORDER BY product_count DESC, category NULLS LAST LIMIT 3
