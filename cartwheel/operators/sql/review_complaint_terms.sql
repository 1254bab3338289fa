-- Words found in a larger share of a category's bad reviews than of its good ones.
WITH r AS (SELECT DISTINCT r.* FROM reviews r WHERE review_text IS NOT NULL AND rating IN (1, 2, 4, 5)),
j AS (SELECT r.*, p.category, rating <= 2 AS bad FROM r JOIN (SELECT DISTINCT product_id, category FROM products) p USING (product_id)),
t AS (SELECT category, count(*) FILTER (bad) AS all_bad, count(*) FILTER (NOT bad) AS all_good FROM j GROUP BY category),
w AS (SELECT DISTINCT review_id, category, bad, unnest(regexp_extract_all(lower(review_text), '\p{L}[\p{L}\p{M}]*')) AS term FROM j),
c AS (SELECT category, term, count(*) FILTER (bad) AS b, count(*) FILTER (NOT bad) AS g FROM w GROUP BY category, term)
SELECT c.category, term, b, g, b / all_bad, CASE WHEN all_good > 0 THEN g / all_good ELSE 0 END
FROM c JOIN t ON c.category IS NOT DISTINCT FROM t.category
WHERE b >= 5 AND (all_good = 0 OR b::HUGEINT * all_good > g::HUGEINT * all_bad)
