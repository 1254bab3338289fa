-- Order rows analyses cannot trust, with the first rule they break (as_of 2026-10-01).
WITH o AS (SELECT DISTINCT * FROM shop_orders),
r AS (SELECT order_id, CASE
        WHEN customer_id IS NULL THEN 'null_customer'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
        WHEN order_date IS NULL OR order_date > TIMESTAMP '2026-10-01' THEN 'bad_date'
        WHEN status IS NULL OR status NOT IN ('pending', 'paid', 'shipped', 'cancelled', 'returned') THEN 'bad_status'
        WHEN total_amount IS NULL THEN 'null_total' END AS reason FROM o)
SELECT * FROM r WHERE reason IS NOT NULL
