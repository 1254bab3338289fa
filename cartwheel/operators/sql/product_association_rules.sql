-- Rules A -> B for pairs in at least 20 completed-order baskets.
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           JOIN (SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('paid', 'shipped')) o ON i.order_id = o.order_id
           WHERE i.product_id IN (SELECT product_id FROM products)),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, COUNT(*) AS f FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS f FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 20)
SELECT p.a AS antecedent_id, p.b AS consequent_id, p.f AS pair_orders, p.f / n.n AS support, p.f / ca.f AS confidence,
       (p.f / ca.f) / (cb.f / n.n) AS lift
FROM p JOIN c ca ON ca.product_id = p.a JOIN c cb ON cb.product_id = p.b, n
