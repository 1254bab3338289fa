-- Each order's total set to its exact line sum; orders without lines keep theirs.
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders),
s AS (SELECT order_id, coalesce(SUM(quantity * unit_price), 0) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, CAST(CASE WHEN s.order_id IS NOT NULL THEN s.s ELSE o.total_amount END AS DECIMAL(20,2)) AS total_amount
FROM o LEFT JOIN s USING (order_id)
