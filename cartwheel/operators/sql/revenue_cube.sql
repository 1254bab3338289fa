-- Completed-order line revenue by category, shipping country and month with all subtotals.
WITH o AS (SELECT DISTINCT order_id, shipping_country, strftime(order_date, '%Y-%m') AS month FROM shop_orders WHERE status IN ('paid', 'shipped')),
l AS (SELECT DISTINCT * FROM order_items),
j AS (SELECT p.category, o.shipping_country, o.month, l.quantity * l.unit_price AS amount
      FROM l JOIN o ON l.order_id = o.order_id JOIN (SELECT DISTINCT product_id, category FROM products) p ON l.product_id = p.product_id)
SELECT category, shipping_country, month,
       CAST(grouping(category) + 2 * grouping(shipping_country) + 4 * grouping(month) AS INTEGER) AS grouping_level,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM j GROUP BY CUBE (category, shipping_country, month)
