-- Every distinct order; totals more than one cent off their line sum replaced by it.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
s AS (SELECT order_id, SUM(quantity * unit_price) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       CAST(CASE WHEN o.total_amount IS NOT NULL AND abs(o.total_amount - coalesce(s.s, 0)) > 0.01 THEN coalesce(s.s, 0)
                 ELSE o.total_amount END AS DECIMAL(10,2)) AS total_amount, o.shipping_country
FROM o LEFT JOIN s USING (order_id)
