-- Standardised orders with a usable flag.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
t AS (SELECT order_id, lower(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS customer_id, order_date,
             lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s, total_amount,
             regexp_replace(shipping_country, '^\s+|\s+$', '', 'g') AS shipping_country FROM o),
u AS (SELECT *, CASE WHEN s IN ('pending', 'paid', 'shipped', 'cancelled', 'returned') THEN s ELSE 'unknown' END AS status FROM t)
SELECT order_id, customer_id, order_date, status, total_amount, shipping_country,
       customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL AND status <> 'unknown' AS usable
FROM u
