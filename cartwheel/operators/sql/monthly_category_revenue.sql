-- Line revenue per month and category of completed orders since 2026-04-01 (as_of minus 6 months).
WITH o AS (SELECT DISTINCT order_id, strftime(order_date, '%Y-%m') AS month FROM shop_orders
           WHERE status IN ('paid', 'shipped') AND order_date >= TIMESTAMP '2026-04-01 00:00:00'),
l AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT product_id, category FROM products)
SELECT o.month, p.category, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(20,2)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id
GROUP BY o.month, p.category
ORDER BY month DESC, revenue DESC, category
