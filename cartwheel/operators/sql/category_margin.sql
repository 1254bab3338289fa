-- Revenue, cost and gross margin per category over completed-order lines.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('paid', 'shipped')),
l AS (SELECT DISTINCT * FROM order_items WHERE quantity IS NOT NULL AND unit_price IS NOT NULL),
p AS (SELECT DISTINCT product_id, category, cost FROM products WHERE cost IS NOT NULL),
g AS (SELECT p.category, SUM(l.quantity * l.unit_price) AS rev, SUM(l.quantity * p.cost) AS cst
      FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id GROUP BY p.category),
c AS (SELECT *, CAST((rev - cst) * 100 AS HUGEINT) AS mn, CAST(rev * 100 AS HUGEINT) AS rd FROM g)
SELECT category, CAST(rev AS DECIMAL(20,2)) AS revenue, CAST(cst AS DECIMAL(20,2)) AS cost, CAST(rev - cst AS DECIMAL(20,2)) AS margin,
       CAST(CASE WHEN rd <> 0 THEN sign(mn) * sign(rd) * ((20000 * abs(mn) + abs(rd)) // (2 * abs(rd))) END / 100.0 AS DECIMAL(20,2)) AS margin_pct
FROM c
