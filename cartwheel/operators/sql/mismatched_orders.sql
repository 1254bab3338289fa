-- Orders with lines whose total is more than one cent off the line sum.
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM shop_orders WHERE total_amount IS NOT NULL),
s AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount AS order_total, CAST(s.s AS DECIMAL(20,2)) AS calculated_total,
       CAST(abs(o.total_amount - s.s) AS DECIMAL(20,2)) AS difference
FROM o JOIN s USING (order_id) WHERE s.s IS NOT NULL AND abs(o.total_amount - s.s) > 0.01
ORDER BY difference DESC, order_id
