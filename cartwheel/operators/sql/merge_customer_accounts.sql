-- Accounts that share email addresses, merged into the oldest.
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM customers),
l AS (SELECT DISTINCT a.customer_id AS u, b.customer_id AS v FROM e a JOIN e b ON a.email = b.email AND a.email <> ''),
reach(u, v) AS (SELECT DISTINCT customer_id, customer_id FROM customers UNION SELECT reach.u, l.v FROM reach JOIN l ON reach.v = l.u),
s AS (SELECT customer_id, min(signup_date) AS since FROM customers GROUP BY customer_id),
g AS (SELECT u AS customer_id, v, row_number() OVER (PARTITION BY u ORDER BY since NULLS LAST, v) AS n FROM reach JOIN s ON v = customer_id),
o AS (SELECT customer_id, count(DISTINCT order_id) AS orders FROM shop_orders GROUP BY customer_id),
r AS (SELECT customer_id, count(DISTINCT review_id) AS reviews FROM reviews GROUP BY customer_id)
SELECT customer_id, v AS account_id, coalesce(orders, 0) AS orders, coalesce(reviews, 0) AS reviews
FROM g LEFT JOIN o USING (customer_id) LEFT JOIN r USING (customer_id) WHERE n = 1
