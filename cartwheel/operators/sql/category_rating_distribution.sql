-- Spread of valid ratings over 1-5 stars within each category.
WITH r AS (SELECT DISTINCT review_id, product_id, rating FROM reviews WHERE rating BETWEEN 1 AND 5),
g AS (SELECT p.category, r.rating, COUNT(*) AS reviews FROM r JOIN (SELECT DISTINCT product_id, category FROM products) p USING (product_id)
      GROUP BY p.category, r.rating),
t AS (SELECT *, SUM(reviews) OVER (PARTITION BY category) AS total FROM g)
SELECT category, CAST(rating AS INTEGER) AS rating, reviews, CAST(((20000 * reviews + total) // (2 * total)) / 100.0 AS DECIMAL(10,2)) AS share_pct FROM t
