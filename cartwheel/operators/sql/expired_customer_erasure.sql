-- Customers without activity in the twelve months before 2026-10-01.
WITH c AS (SELECT lower(trim(customer_id)) AS id, max(signup_date) AS seen FROM customers GROUP BY 1),
o AS (SELECT lower(trim(customer_id)) AS id, max(order_date) AS seen, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY 1),
r AS (SELECT lower(trim(customer_id)) AS id, max(created_at) AS seen, count(DISTINCT review_id) AS n FROM reviews GROUP BY 1)
SELECT id, greatest(c.seen, o.seen, r.seen), coalesce(o.n, 0), coalesce(r.n, 0)
FROM c LEFT JOIN o USING (id) LEFT JOIN r USING (id) WHERE greatest(c.seen, o.seen, r.seen) < TIMESTAMP '2025-10-01'
