-- Orders holding each category and how many of them were returned.
WITH oc AS (SELECT DISTINCT i.order_id, p.category FROM order_items i JOIN (SELECT DISTINCT product_id, category FROM products) p
            ON i.product_id = p.product_id),
o AS (SELECT DISTINCT order_id, status FROM shop_orders),
g AS (SELECT category, COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'returned') AS returned_orders
      FROM oc JOIN o USING (order_id) GROUP BY category)
SELECT category, orders, returned_orders, CAST(((20000 * returned_orders + orders) // (2 * orders)) / 100.0 AS DECIMAL(10,2)) AS return_rate_pct FROM g
