-- Catalog products without a completed-order sale in the 90 days before 2026-10-01.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND order_date < TIMESTAMP '2026-10-01'),
last AS (SELECT i.product_id, MAX(o.order_date) AS last_sold_at FROM order_items i JOIN o ON i.order_id = o.order_id GROUP BY i.product_id),
p AS (SELECT DISTINCT product_id, name, category FROM products)
SELECT p.product_id, p.name, p.category, last.last_sold_at FROM p LEFT JOIN last USING (product_id)
WHERE last.last_sold_at IS NULL OR last.last_sold_at < TIMESTAMP '2026-07-03'
