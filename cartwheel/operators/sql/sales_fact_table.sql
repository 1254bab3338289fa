-- One wide row per distinct order line.
WITH c AS (SELECT lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS id, any_value(country) AS country,
                  any_value(is_premium) AS is_premium
           FROM (SELECT DISTINCT * FROM customers) GROUP BY 1 HAVING count(*) = 1),
o AS (SELECT DISTINCT order_id, lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS customer_id, order_date,
             lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
             regexp_replace(shipping_country, '^\s+|\s+$', '', 'g') AS shipping_country FROM shop_orders),
p AS (SELECT DISTINCT product_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category, cost FROM products)
SELECT order_item_id, l.order_id, l.product_id, o.customer_id, order_date, status, shipping_country, category,
       regexp_replace(c.country, '^\s+|\s+$', '', 'g') AS customer_country, c.is_premium = 'True' AS is_premium,
       quantity, unit_price, quantity * unit_price AS revenue, quantity * p.cost AS cost
FROM (SELECT DISTINCT * FROM order_items) l LEFT JOIN o ON l.order_id = o.order_id
LEFT JOIN p ON l.product_id = p.product_id LEFT JOIN c ON o.customer_id = c.id
