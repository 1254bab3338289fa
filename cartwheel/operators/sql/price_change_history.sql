-- Prices charged per product with first and last use.
WITH l AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND unit_price IS NOT NULL),
o AS (SELECT DISTINCT order_id, order_date FROM shop_orders),
p AS (SELECT DISTINCT product_id, price AS list_price FROM products),
u AS (SELECT l.product_id, unit_price, count(*) AS lines, min(order_date) AS first_used_at, max(order_date) AS last_used_at
      FROM l LEFT JOIN o USING (order_id) GROUP BY ALL),
c AS (SELECT *, ((list_price - unit_price) * 100)::HUGEINT AS gap, (list_price * 100)::HUGEINT AS whole FROM u LEFT JOIN p USING (product_id))
SELECT product_id, unit_price, lines, first_used_at, last_used_at, list_price,
       CASE WHEN whole <> 0 THEN sign(gap) * ((abs(gap) * 20000 + whole) // (2 * whole)) / 100 END AS discount_pct
FROM c
