-- Ten largest completed orders with a known customer and a line of a known product, with product names.
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE status IN ('paid', 'shipped')
           AND customer_id IN (SELECT customer_id FROM customers)),
p AS (SELECT DISTINCT product_id, name FROM products),
l AS (SELECT DISTINCT i.order_item_id, i.order_id, i.product_id, p.name FROM order_items i JOIN p ON i.product_id = p.product_id),
agg AS (SELECT order_id, string_agg(name, ', ' ORDER BY order_item_id) AS product_names, COUNT(DISTINCT product_id) AS product_count
        FROM l GROUP BY order_id),
c AS (SELECT customer_id, min({'name': name, 'email': email, 'country': country}) AS c FROM customers GROUP BY customer_id)
SELECT o.order_id, c.c.name AS customer_name, c.c.email AS customer_email, c.c.country AS customer_country,
       agg.product_names, agg.product_count, o.order_date, o.status, CAST(o.total_amount AS DECIMAL(10,2)) AS order_total
FROM o JOIN agg ON o.order_id = agg.order_id JOIN c ON o.customer_id = c.customer_id
ORDER BY o.total_amount DESC NULLS LAST, o.order_id LIMIT 10
