-- Orders by number of lines, orders without lines included.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
l AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS n FROM order_items GROUP BY order_id)
SELECT CAST(coalesce(n, 0) AS BIGINT) AS lines, COUNT(*) AS orders FROM o LEFT JOIN l USING (order_id) GROUP BY 1
