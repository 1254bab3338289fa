-- Mean valid rating per category and review month.
WITH r AS (SELECT DISTINCT review_id, product_id, rating, created_at FROM reviews WHERE rating BETWEEN 1 AND 5 AND created_at IS NOT NULL),
g AS (SELECT p.category, strftime(r.created_at, '%Y-%m') AS month, COUNT(*) AS reviews, SUM(rating) AS stars
      FROM r JOIN (SELECT DISTINCT product_id, category FROM products) p USING (product_id) GROUP BY 1, 2)
SELECT category, month, reviews, CAST(((200 * stars + reviews) // (2 * reviews)) / 100.0 AS DECIMAL(10,2)) AS avg_rating FROM g
