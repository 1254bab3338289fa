-- Three best-selling products by completed-order revenue within each category.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('paid', 'shipped')),
l AS (SELECT DISTINCT * FROM order_items),
p AS (SELECT DISTINCT product_id, category FROM products),
g AS (SELECT l.product_id, p.category, SUM(l.quantity * l.unit_price) AS revenue
      FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id GROUP BY l.product_id, p.category),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM g)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(revenue AS DECIMAL(20,2)) AS revenue FROM r WHERE rank <= 3
