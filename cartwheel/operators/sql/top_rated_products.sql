-- Ten best mean valid ratings among products with at least 10 valid reviews.
WITH r AS (SELECT DISTINCT review_id, product_id, rating FROM reviews WHERE rating BETWEEN 1 AND 5),
g AS (SELECT product_id, COUNT(*) AS review_count, SUM(rating) AS stars FROM r GROUP BY product_id HAVING COUNT(*) >= 10),
p AS (SELECT DISTINCT product_id, name, category FROM products)
SELECT g.product_id, p.name, p.category, g.review_count,
       CAST(((200 * stars + review_count) // (2 * review_count)) / 100.0 AS DECIMAL(10,2)) AS avg_rating
FROM g JOIN p USING (product_id)
ORDER BY avg_rating DESC, review_count DESC, product_id LIMIT 10
