-- Ten product pairs bought together in the most completed orders.
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           JOIN (SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('paid', 'shipped')) o ON i.order_id = o.order_id
           WHERE i.product_id IN (SELECT product_id FROM products)),
p AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 ORDER BY n DESC, a, b LIMIT 10),
names AS (SELECT DISTINCT product_id, name FROM products)
SELECT n1.name AS product1_name, n2.name AS product2_name, p.n AS times_bought_together
FROM p JOIN names n1 ON n1.product_id = p.a JOIN names n2 ON n2.product_id = p.b ORDER BY p.n DESC, p.a, p.b
