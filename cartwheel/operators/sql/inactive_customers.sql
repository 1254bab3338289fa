-- Customers without a completed order in the 180 days before 2026-10-01.
WITH o AS (SELECT customer_id, COUNT(DISTINCT order_id) AS completed_orders, MAX(order_date) AS last_order_at FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND order_date < TIMESTAMP '2026-10-01' GROUP BY customer_id)
SELECT c.customer_id, coalesce(completed_orders, 0) AS completed_orders, last_order_at
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN o USING (customer_id)
WHERE last_order_at IS NULL OR last_order_at < TIMESTAMP '2026-04-04'
