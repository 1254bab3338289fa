-- Units, orders, revenue and first/last sale per product on completed-order lines.
WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders WHERE status IN ('paid', 'shipped')),
l AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL),
g AS (SELECT l.product_id, SUM(quantity) AS units, COUNT(DISTINCT l.order_id) AS orders,
             SUM(quantity * unit_price) AS revenue, MIN(order_date) AS first_sold_at, MAX(order_date) AS last_sold_at
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY l.product_id)
SELECT g.product_id, p.name, CAST(units AS BIGINT) AS units, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue, first_sold_at, last_sold_at
FROM g LEFT JOIN (SELECT DISTINCT product_id, name FROM products) p USING (product_id)
