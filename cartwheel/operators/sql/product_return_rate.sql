-- Ten products most often in returned orders, relative to all orders holding them.
WITH po AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
o AS (SELECT DISTINCT order_id, status FROM shop_orders),
g AS (SELECT po.product_id, COUNT(*) AS total_orders, COUNT(*) FILTER (WHERE o.status = 'returned') AS returned_orders
      FROM po JOIN o USING (order_id) GROUP BY po.product_id),
p AS (SELECT DISTINCT product_id, name, category FROM products)
SELECT g.product_id, p.name, p.category, total_orders, returned_orders,
       CAST(((20000 * returned_orders + total_orders) // (2 * total_orders)) / 100.0 AS DECIMAL(10,2)) AS return_rate_pct
FROM g JOIN p USING (product_id) WHERE returned_orders > 0
ORDER BY return_rate_pct DESC, returned_orders DESC, product_id LIMIT 10
