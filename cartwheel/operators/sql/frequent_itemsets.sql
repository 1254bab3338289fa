-- Sets of one to three products in at least 0.5% of completed-order baskets.
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM order_items i
           JOIN (SELECT DISTINCT order_id FROM shop_orders WHERE status IN ('paid', 'shipped')) o ON i.order_id = o.order_id
           WHERE i.product_id IN (SELECT product_id FROM products)),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
one AS (SELECT [product_id] AS items, 1 AS size, COUNT(*) AS freq FROM b GROUP BY product_id),
two AS (SELECT [x.product_id, y.product_id] AS items, 2 AS size, COUNT(*) AS freq FROM b x JOIN b y
        ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY x.product_id, y.product_id),
three AS (SELECT [x.product_id, y.product_id, z.product_id] AS items, 3 AS size, COUNT(*) AS freq FROM b x
          JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
          JOIN b z ON y.order_id = z.order_id AND y.product_id < z.product_id GROUP BY 1)
SELECT items, CAST(size AS INTEGER) AS size, freq FROM (SELECT * FROM one UNION ALL SELECT * FROM two UNION ALL SELECT * FROM three), n
WHERE freq * 1000 >= 5 * n.n
