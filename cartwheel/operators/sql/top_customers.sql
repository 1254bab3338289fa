-- Biggest spenders on completed orders since 2025-10-01 (as_of 2026-10-01 minus 12 months).
WITH o AS (
  SELECT DISTINCT order_id, customer_id, total_amount FROM shop_orders
  WHERE status IN ('paid', 'shipped') AND order_date >= TIMESTAMP '2025-10-01 00:00:00'
    AND customer_id IN (SELECT customer_id FROM customers)
), s AS (
  SELECT customer_id, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_spend, COUNT(*) AS order_count
  FROM o GROUP BY customer_id
), p AS (
  SELECT customer_id, min({'name': name, 'email': email, 'country': country}) AS c FROM customers GROUP BY customer_id
)
SELECT s.customer_id, p.c.name AS name, p.c.email AS email, p.c.country AS country, total_spend, order_count
FROM s JOIN p USING (customer_id)
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10
