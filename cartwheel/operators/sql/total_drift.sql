-- Orders whose total is more than one cent off their line sum (no lines sum to 0).
WITH o AS (SELECT DISTINCT order_id, total_amount FROM shop_orders WHERE total_amount IS NOT NULL),
s AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.total_amount AS current_total, CAST(coalesce(s.s, 0) AS DECIMAL(20,2)) AS calculated_total
FROM o LEFT JOIN s USING (order_id) WHERE abs(o.total_amount - coalesce(s.s, 0)) > 0.01
